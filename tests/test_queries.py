"""Jobs over the sf0.01 and odd tables: exact ones against reference SQL,
approximate ones against the bounds they promise, checked by brute force."""

import math
import os

import pytest

from shelfgram.plans import daily, reports
from tests.helpers import duckdb_over

LINE_TABLES = ("sku_snapshot_lines", "stock_chain_lines", "rerun_text_lines")
DAY = "2026-11-30"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder, LINE_TABLES)


def test_distinct_gram_estimate(spark, folder, con):
    got = reports.approx_distinct_grams_per_class(spark, folder).toPandas().set_index("class_id")
    exact = con.sql(reports.APPROX_DISTINCT_GRAMS_SQL).df().set_index("class_id")
    assert set(got.index) == set(exact.index)
    for c, row in exact.iterrows():
        e, x = got.loc[c, "est_distinct_grams"], row["est_distinct_grams"]
        assert (e == x) if x <= 100 else abs(e - x) <= 0.05 * x, (c, e, x)


def test_frequent_gram_bounds(spark, folder, con):
    got = reports.approx_frequent_grams(spark, folder).toPandas().set_index("gram")
    share = con.sql(reports._CTES + "SELECT gram, occ / sum(occ) OVER () AS share FROM stats").df().set_index("gram")
    must = set(share.index[share.share >= 0.001])
    assert must <= set(got.index)
    assert not (set(got.index) & set(share.index[share.share < 0.0005]))
    for g, row in got.iterrows():
        assert abs(row.est_share - share.loc[g, "share"]) <= 1e-4


def test_score_quantile_ranks(spark, folder, con):
    got = reports.approx_score_quantiles(spark, folder).toPandas()
    scores = con.sql(daily.SCORES_SQL).df()
    by_class = {c: sorted(g.score) for c, g in scores.groupby("class_id")}
    for row in got.itertuples():
        values = by_class[row.class_id]
        n = len(values)
        assert row.n_items == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, s in enumerate(values) if abs(s - v) <= 1e-12]
            assert any(abs(r - target) <= slack for r in ranks), (row.class_id, q, v)
