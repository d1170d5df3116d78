"""Line tables: raw tab-separated lines with the place each line came from.

The jobs receive their inputs as headerless, tab-separated text with nothing
typed, trimmed or quoted. A *line table* keeps each line as one string next to
its directory partition values, its file name and its 0-based line number, so
that a line can be traced back and a position delivered twice can be told
apart from two different lines. Fields are read by position after splitting on
every tab; empty fields, trailing ones included, count.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgram.functions.text import field, split_fields
from shelfgram.sources.tables import spread

# End date that marks an open (current) row of the stock history chain.
OPEN_END_DATE = "4712-12-31"
# Value of the ``dp`` partition for open and for closed stock rows.
OPEN_PARTITION = "ACTIVE"
CLOSED_PARTITION = "HISTORY"


@dataclass(frozen=True)
class LineLayout:
    """Where the fields a job reads sit in a line, and how many fields a usable
    line must have (at least ``min_fields``, or exactly that many when
    ``exact``)."""

    source: str
    min_fields: int
    fields: tuple[tuple[str, int], ...]
    exact: bool = False

    def accepts(self, n_fields: Column) -> Column:
        return n_fields == self.min_fields if self.exact else n_fields >= self.min_fields


# Daily catalog snapshot: item id, name, shelf status, class id and class name.
CATALOG = LineLayout(
    "catalog", 32, (("item_id", 0), ("name", 1), ("status", 24), ("class_id", 30), ("class_name", 31))
)
# Stock history chain: item id, station, and the start and end of the version.
STOCK = LineLayout("stock", 5, (("item_id", 3), ("station", 4), ("start", 6), ("stop", 7)))
# Text left by an earlier run: its items and its weights.
SAVED_ITEMS = LineLayout(
    "skuInfo", 4, (("item_id", 0), ("name", 1), ("class_id", 2), ("class_name", 3)), exact=True
)
SAVED_WEIGHTS = LineLayout("TFIDFout", 3, (("class_id", 0), ("gram", 1), ("tfidf", 2)), exact=True)

CATALOG_POSITION = ("dt", "file", "line_no")
STOCK_POSITION = ("dp", "dt", "end_date", "file", "line_no")
SAVED_POSITION = ("dir", "file", "line_no")


def as_date(day: str | _dt.date) -> _dt.date:
    """A snapshot day given as ``yyyy-MM-dd`` text or a date."""
    if day is None:
        raise ValueError("a snapshot day is required")
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def with_fields(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split ``line`` once and add ``n_fields`` and the layout's named fields as text.

    ``keep`` names the other columns to carry along. Short lines get nulls in
    the missing fields; use :func:`usable` or :func:`malformed` to tell them apart.
    """
    # The split goes through a one-row generator so that it is computed once per
    # line: filters on the fields cannot be pushed beneath a Generate, whereas
    # beneath a plain projection every condition would split the line again.
    lines = spread(lines.select(*keep, "line"), ("line",))
    parts = lines.select(*keep, "line", F.explode(F.array(split_fields("line"))).alias("_fields"))
    return parts.select(
        *keep,
        "line",
        F.size("_fields").alias("n_fields"),
        *[field("_fields", pos).alias(name) for name, pos in layout.fields],
    )


def usable(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with enough fields for ``layout``, split into named fields."""
    parsed = with_fields(lines, layout, keep)
    return parsed.where(layout.accepts(F.col("n_fields")))


def malformed(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines too short (or, for exact layouts, of the wrong width) to parse."""
    counted = lines.select(*keep, "line", F.size(split_fields("line")).alias("n_fields"))
    return counted.where(~layout.accepts(F.col("n_fields")))


def snapshot_day(catalog_lines: DataFrame, day: str | _dt.date) -> DataFrame:
    """Catalog lines of one snapshot day; the day filter reaches the scan."""
    return catalog_lines.where(F.col("dt") == F.lit(as_date(day)))


def open_stock(stock_lines: DataFrame, open_end: str = OPEN_END_DATE) -> DataFrame:
    """Open rows of the stock chain: the ``dp=ACTIVE/dt=<open>/end_date=<open>`` partition."""
    end = F.lit(as_date(open_end))
    return stock_lines.where(
        (F.col("dp") == OPEN_PARTITION) & (F.col("dt") == end) & (F.col("end_date") == end)
    )


def strict_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` field as a date, null when missing or not a real day."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, "yyyy-MM-dd")


def project_catalog(lines: DataFrame) -> DataFrame:
    """Catalog rows (dt, file, line_no, item_id, name, status, class_id,
    class_name, n_fields) of lines wide enough to parse; values stay text."""
    return usable(lines, CATALOG, keep=CATALOG_POSITION)


def project_stock(lines: DataFrame) -> DataFrame:
    """(item_id, station) of stock lines wide enough to parse; no quantity is read."""
    return usable(lines, STOCK).select("item_id", "station")
