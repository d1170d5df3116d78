"""From parsed catalog and stock rows to the items that get scored.

An *item* is a distinct (item_id, name, class_id, class_name) row: the id is
not a key, so an id listed under two names or two classes gives two items and
both are fitted and scored. Every function takes and returns a DataFrame and
composes with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import clean_name, is_ascii_digits

# Literal that marks test listings ("test" in Chinese); rows whose cleaned
# name contains it are not real items.
TEST_KEYWORD = "测试"
# Shelf status code of rows that are excluded (compared exactly: "04" passes).
EXCLUDED_STATUS = "4"


def clean_names(df: DataFrame, col: str = "name") -> DataFrame:
    """Delete ASCII commas, LF, tab and CR from ``col``."""
    return df.withColumn(col, clean_name(col))


def exclude_keyword(df: DataFrame, col: str = "name", keyword: str = TEST_KEYWORD) -> DataFrame:
    """Drop rows whose ``col`` contains ``keyword`` (case-sensitive); a null drops."""
    return df.where(~F.col(col).contains(keyword))


def require_numeric_id(df: DataFrame, col: str = "class_id") -> DataFrame:
    """Keep rows whose ``col`` is one or more ASCII digits and nothing else."""
    return df.where(is_ascii_digits(col))


def exclude_status(df: DataFrame, col: str = "status", code: str = EXCLUDED_STATUS) -> DataFrame:
    """Drop rows whose ``col`` is exactly ``code``; other codes, empty and null pass."""
    return df.where(~F.col(col).eqNullSafe(code))


def require_station(stock: DataFrame, col: str = "station") -> DataFrame:
    """Keep stock rows that name a station (not null, not empty; ``\\N`` counts)."""
    return stock.where(F.col(col).isNotNull() & (F.col(col) != ""))


def stocked_ids(stock: DataFrame, key: str = "item_id") -> DataFrame:
    """Distinct item ids of ``stock``; partial aggregation collapses a hot id
    before the shuffle."""
    return stock.select(key).where(F.col(key).isNotNull()).distinct()


def keep_stocked(catalog: DataFrame, stock: DataFrame, key: str = "item_id") -> DataFrame:
    """Left semi join: catalog rows whose ``key`` equals a stock row's exactly.

    Several stock rows never multiply an item. The stock side is reduced to
    distinct ids first; adaptive execution broadcasts it when it is small and
    otherwise splits a skewed catalog key across tasks.
    """
    return catalog.join(stocked_ids(stock, key), key, "left_semi")


def drop_stocked(catalog: DataFrame, stock: DataFrame, key: str = "item_id") -> DataFrame:
    """Left anti join: catalog rows that no stock row names."""
    return catalog.join(stocked_ids(stock, key), key, "left_anti")


def distinct_items(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (by..., item_id, name, class_id, class_name); status is
    not compared."""
    return df.select(*by, *ITEM_COLUMNS).distinct()


def filter_catalog(
    catalog: DataFrame, keyword: str = TEST_KEYWORD, status_code: str = EXCLUDED_STATUS
) -> DataFrame:
    """Clean names, then drop test listings, non-numeric class ids and the
    excluded status, in that order (cleaning first, so a keyword split by a
    comma is still found)."""
    return (
        catalog.transform(clean_names)
        .transform(exclude_keyword, keyword=keyword)
        .transform(require_numeric_id)
        .transform(exclude_status, code=status_code)
    )


def build_items(
    catalog: DataFrame,
    stock: DataFrame,
    keyword: str = TEST_KEYWORD,
    status_code: str = EXCLUDED_STATUS,
    with_station: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Stocked, cleaned, filtered and de-duplicated items.

    ``catalog`` has item_id, name, status, class_id and class_name (plus the
    ``by`` columns, e.g. ``dt`` to build several days at once); ``stock`` has
    item_id (and station when ``with_station``). Duplicates are removed before
    the stock join, so repeated lines are collapsed map-side and a hot id that
    is only repeated lines never reaches the join.
    """
    items = distinct_items(filter_catalog(catalog, keyword, status_code), by)
    if with_station:
        stock = require_station(stock)
    return keep_stocked(items, stock).select(*by, *ITEM_COLUMNS)
