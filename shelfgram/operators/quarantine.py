"""Setting aside lines too short to parse, so a run can skip them and say so."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.sources.lines import CATALOG, SAVED_ITEMS, SAVED_WEIGHTS, STOCK, malformed

QUARANTINE_COLUMNS = ("source", "partition", "file", "line_no", "n_fields", "line")


def _day_text(col: str):
    return F.date_format(F.col(col), "yyyy-MM-dd")


def catalog_quarantine(catalog_lines: DataFrame) -> DataFrame:
    """Catalog lines with fewer fields than a catalog row needs."""
    bad = malformed(catalog_lines, CATALOG, keep=("dt", "file", "line_no"))
    return bad.select(
        F.lit(CATALOG.source).alias("source"),
        F.concat(F.lit("dt="), _day_text("dt")).alias("partition"),
        "file",
        "line_no",
        "n_fields",
        "line",
    )


def stock_quarantine(stock_lines: DataFrame) -> DataFrame:
    """Stock chain lines with fewer fields than a stock row needs."""
    bad = malformed(stock_lines, STOCK, keep=("dp", "dt", "end_date", "file", "line_no"))
    return bad.select(
        F.lit(STOCK.source).alias("source"),
        F.concat(
            F.lit("dp="), F.col("dp"), F.lit("/dt="), _day_text("dt"), F.lit("/end_date="), _day_text("end_date")
        ).alias("partition"),
        "file",
        "line_no",
        "n_fields",
        "line",
    )


def saved_quarantine(saved_lines: DataFrame) -> DataFrame:
    """Saved item and weight lines whose width is not exactly their layout's
    (torn or short lines left by a stopped run)."""
    parts = []
    for layout in (SAVED_ITEMS, SAVED_WEIGHTS):
        lines = saved_lines.where(F.col("dir") == layout.source)
        bad = malformed(lines, layout, keep=("dir", "file", "line_no"))
        parts.append(
            bad.select(
                F.col("dir").alias("source"), F.col("dir").alias("partition"), "file", "line_no", "n_fields", "line"
            )
        )
    return parts[0].unionByName(parts[1])


def quarantine(*parts: DataFrame) -> DataFrame:
    """Union of quarantined lines, one row per line position (a position
    delivered twice appears once)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source", "partition", "file", "line_no"])
