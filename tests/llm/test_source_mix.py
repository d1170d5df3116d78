"""The mix against its targets and against Sainte-Laguë's method dealt block by block."""

import math
from collections import Counter

import pytest

from shelfgram.llm.source_mix import block_quotas, cut_pieces, mixed, rotating_weights, targets
from tests.llm.helpers import documents, prose


def sources(spark, rows):
    """Documents of several sources: (id, source, text)."""
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS size", "'x' AS target")


def shared(sizes, weights, budget, most=3):
    """Shares a budget by weight, over and over, until no source is above its limit."""
    out = {}
    while True:
        left = [s for s in sizes if s not in out and weights[s] > 0]
        rest = budget - sum(out.values())
        even = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        over = [s for s in left if even[s] > most * sizes[s]]
        if not over:
            return out | even
        out |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1000, 5, 40, 0], [0, 0], [7]])
def test_targets_share_what_is_over(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes))]
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in zip(names, sizes)], "_source string, source_size long, weight int")
    got = {r._source: r.target for r in targets(table, sum(sizes)).collect()}
    want = shared(dict(zip(names, sizes)), weights, sum(sizes))
    assert set(got) == set(want)
    assert all(math.isclose(got[s], want[s], abs_tol=1e-9) for s in want)


@pytest.mark.parametrize("blocks,shards", [(0, 3), (1, 4), (97, 8), (1000, 7)])
def test_quotas_equal_blocks_dealt_one_by_one(spark, blocks, shards):
    shares = {"a": 500.0, "b": 1.0, "c": 33.0, "d": 33.0, "e": 250.0} | {f"x{i}": 2.0 for i in range(20)}
    dealt, ends = Counter(), {}
    for block in range(blocks + 1):
        for shard in range(shards):
            if math.floor((shard + 1) * blocks / shards) == block:
                ends[shard] = dict(dealt)
        dealt[min(shares, key=lambda s: (-shares[s] / (2 * dealt[s] + 1), s))] += 1
    table = spark.createDataFrame(list(shares.items()), "_source string, target double")
    got = {(r._source, r.shard): r.quota for r in block_quotas(table, blocks, shards).collect()}
    assert got == {(s, shard): ends[shard].get(s, 0) for s in shares for shard in range(shards)}


def test_mix_reaches_targets_and_repeats_no_document_too_often(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, prose(i, 5 + i % 50)) for i in range(400)]
    rows += [(1000, "tiny", "one two"), (1001, "empty", None), (1002, "empty", ""), (1003, "s0", None), (1004, "s0", prose(7, 3000))]
    docs = sources(spark, rows)
    got = mixed(docs, rotating_weights(docs), shards=5).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(p.length for p in r.pieces)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target["tiny"] == 6 and target["empty"] == 0
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixed(docs.repartition(7), rotating_weights(docs), shards=5).collect()
    assert sorted(again, key=str) == sorted(got, key=str)


def test_pieces_give_the_words_that_were_counted(spark):
    docs = sources(spark, [(i, f"s{i % 3}", prose(i, 30)) for i in range(60)])
    mix = mixed(docs, rotating_weights(docs), budget=900, shards=4).checkpoint()
    texts = cut_pieces(docs, mix).collect()
    assert {r.shard for r in texts} == set(range(4))
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in mix.collect())
    assert abs(sum(len(r.text.split()) for r in texts) - 900) <= 3


def test_empty_and_unweighted_tables(spark):
    docs = sources(spark, [])
    assert mixed(docs, rotating_weights(docs)).count() == 0
    docs = documents(spark, {1: "a b", 2: None})
    assert [r.taken for r in mixed(docs, rotating_weights(docs).limit(0)).collect()] == [0, 0]
