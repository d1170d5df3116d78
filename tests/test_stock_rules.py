"""Which stock rows make an item stocked: open rows, rows valid on a past
day, and rows that name a station. All rows are made up for the tests."""

import datetime as dt

from shelfgram.plans.daily import open_stock_rows, stock_rows_valid_on
from tests.fixtures import OPEN, STOCK_SCHEMA

DAY = dt.date(2026, 11, 29)


def line(item, start, stop, station="s1"):
    return "\t".join(["r", "org", "store", item, station, "5", start, stop, "t", "1"])


def test_valid_on_day_boundaries(spark):
    rows = [
        ("HISTORY", dt.date(2026, 11, 30), dt.date(2026, 11, 30), "f", 0, line("a", "2026-11-29", "2026-11-30")),
        ("HISTORY", dt.date(2026, 11, 29), dt.date(2026, 11, 29), "f", 1, line("b", "2026-11-01", "2026-11-29")),
        ("ACTIVE", OPEN, OPEN, "f", 2, line("c", "2026-11-29", "4712-12-31")),
        ("ACTIVE", OPEN, OPEN, "f", 3, line("d", "2026-11-30", "4712-12-31")),
        ("HISTORY", dt.date(2026, 12, 1), dt.date(2026, 12, 1), "f", 4, line("e", "2026-13-01", "2026-12-01")),
        ("HISTORY", dt.date(2026, 12, 1), dt.date(2026, 12, 1), "f", 5, line("g", "2026-11-01", "")),
        ("HISTORY", dt.date(2026, 12, 1), dt.date(2026, 12, 1), "f", 6, "r\torg\tstore\th"),
    ]
    df = spark.createDataFrame(rows, STOCK_SCHEMA)
    assert sorted(r.item_id for r in stock_rows_valid_on(df, DAY).collect()) == ["a", "c"]
    assert sorted(r.item_id for r in open_stock_rows(df).collect()) == ["c", "d"]
