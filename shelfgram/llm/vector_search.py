"""Exact top-k search by inner product, with a table of distances to pivots.

Vectors are kept as whole numbers. By the triangle inequality, the distances of
a query and a candidate to one pivot bound their own distance from below, and so
bound their inner product from above; the best of many pivots counts. A block of
candidates is evaluated in the order of these bounds, and left when the next one
is below the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A component x counts as floor(SCALE * x).
SCALE = 1024
PIVOTS = 16
#: Vectors from which the pivots are chosen.
PIVOT_SAMPLE = 512
#: Vectors in a block of queries, and most in a block of candidates.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
#: Most bytes of queries that are sent to every executor at once; more go in several passes.
BROADCAST_BYTES = 64 << 20
#: Candidates evaluated at a time.
STEP = 128

_BLOCK = "dim int, ids binary, vectors binary, distances binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the whole-number vector of each row (vec_id, embedding).

    Rows with a null id or vector, an empty vector, or a null or non-finite
    component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(F.col("vec_id").cast("long"), whole.alias("vector"))


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components up to PIVOTS vectors that lie far apart, chosen one
    by one from a sample of PIVOT_SAMPLE."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = {}
    for dim in {len(r["vector"]) for r in sample}:
        rows = np.array([r["vector"] for r in sample if len(r["vector"]) == dim], float)
        chosen, near = [rows[0]], np.full(len(rows), np.inf)
        while len(chosen) < min(PIVOTS, len(rows)):
            near = np.minimum(near, ((rows - chosen[-1]) ** 2).sum(axis=1))
            chosen.append(rows[near.argmax()])
        pivots[dim] = np.array(chosen)
    return pivots


def best_in_block(
    query: np.ndarray, query_distances: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray,
    norms: np.ndarray, distances: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates for one query, itself left out."""
    apart = np.abs(distances - query_distances).max(axis=1, initial=0.0)
    bound = (float(query @ query) + norms - apart**2) / 2
    bound += 1 + 1e-9 * (np.abs(bound) + norms)  # for what the roots round off
    bound[ids == own] = -np.inf
    order = np.argsort(-bound)[: len(ids) - int((ids == own).sum())]
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(best) >= k and bound[order[at]] < best[k - 1]:
            break
        some = order[at : at + STEP]
        best_ids, best = np.concatenate([best_ids, ids[some]]), np.concatenate([best, vectors[some] @ query])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def nearest(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors.

    `vectors` has vec_id and embedding; `is_query` is a condition on vec_id. Equal
    scores go by smaller vec_id. Vectors with another number of components than the
    query are no candidates, and rows that repeat an id are candidates each.
    """
    whole = whole_vectors(vectors).checkpoint()
    pivots = choose_pivots(whole)

    def block(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
        lists = table.column("vector")
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        dims = lists.value_lengths().to_numpy(zero_copy_only=False)
        ids = table.column("vec_id").to_numpy()
        for dim in np.unique(dims):
            at = np.flatnonzero(dims == dim)
            rows = lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), dim)
            far = pivots.get(int(dim), np.zeros((0, dim)))
            distances = np.sqrt(((rows[:, None, :] - far[None]) ** 2).sum(axis=2)) if len(far) else np.zeros((len(at), 0))
            yield int(dim), ids[at].tobytes(), rows.tobytes(), distances.tobytes()

    def table_of(rows: list[tuple]) -> pa.Table:
        names = ["dim", "ids", "vectors", "distances"]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, kinds))})

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_BLOCK):
                yield from table_of(list(block(batch.slice(at, CANDIDATE_BLOCK)))).to_batches()

    def queries(table: pa.Table) -> pa.Table:
        return table_of(list(block(table)))

    chosen = whole.where(is_query)
    count, width = chosen.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    passes = max(1, -(-count * (width + PIVOTS + 1) * 8 // BROADCAST_BYTES))
    groups = max(1, -(-count // (QUERY_BLOCK * passes)))

    def asked(number: int) -> DataFrame:
        """The blocks of queries of one pass."""
        mine = chosen.where(F.pmod(F.xxhash64("vec_id", F.lit("pass")), F.lit(passes)) == number)
        mine = mine.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")).applyInArrow(queries, _BLOCK)
        return mine.select("dim", *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "distances")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                rows, asked_rows = (np.frombuffer(row[c], np.int64).reshape(-1, dim) for c in ("vectors", "query_vectors"))
                far, asked_far = (
                    np.frombuffer(row[c], float).reshape(n, -1)
                    for c, n in (("distances", len(ids)), ("query_distances", len(own)))
                )
                norms = (rows.astype(float) ** 2).sum(axis=1)
                found = [best_in_block(q, d, i, ids, rows, norms, far, k) for q, d, i in zip(asked_rows, asked_far, own)]
                columns = [
                    np.repeat(own, [len(f[0]) for f in found]),
                    np.concatenate([f[0] for f in found]),
                    np.concatenate([f[1] for f in found]),
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    blocks = whole.mapInArrow(candidates, _BLOCK)
    found = reduce(DataFrame.union, (
        blocks.join(F.broadcast(asked(number)), "dim").mapInArrow(search, "query_id long, vec_id long, score long")
        for number in range(passes)
    ))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in the `embeddings` table of every vector whose id is
    divisible by 100."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
