"""Periods: how long a row held, from single days or from overlapping spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the end of a period that has none.
NEVER = "9999-12-31"


def day_runs(rows: DataFrame, key: Sequence[str], days: DataFrame, day: str = "dt") -> DataFrame:
    """(key..., first_day, last_day): each unbroken run of days on which a row was there.

    ``rows`` has the key and a day; ``days`` lists the days that count, one row each. Others
    between them do not break a run. The numbers of the days are few and are broadcast.
    """
    numbered = days.select(day).distinct().withColumn("_number", F.row_number().over(Window.orderBy(day)))
    seen = rows.select(*key, day).distinct().join(F.broadcast(numbered), day)
    # Within a run, the day's number and the row's own count grow together.
    own = F.row_number().over(Window.partitionBy(*key).orderBy("_number"))
    runs = seen.withColumn("_run", F.col("_number") - own).groupBy(*key, "_run")
    return runs.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")).drop("_run")


def merged_periods(spans: DataFrame, key: str, member: str) -> DataFrame:
    """(key, start_date, end_date, members): spans (key, member, start, stop) of a key that
    overlap or touch, merged. ``stop`` is the first day after a span, or null if it has no
    end; ``members`` counts the different values of ``member`` in a period."""
    spans = spans.withColumn("stop", F.coalesce("stop", F.lit(NEVER).cast("date"))).where("start < stop").distinct()
    ordered = Window.partitionBy(key).orderBy("start", "stop", member)
    before = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_new", F.when(F.col("start") <= before, 0).otherwise(1))
    spans = spans.withColumn("_period", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(key, "_period").agg(
        F.min("start").alias("start_date"), F.max("stop").alias("_stop"), F.count_distinct(F.coalesce(member, F.lit(""))).alias("members")
    )
    return merged.select(key, "start_date", F.nullif("_stop", F.lit(NEVER).cast("date")).alias("end_date"), "members")


def in_period(rows: DataFrame, periods: DataFrame, key: str, day: str = "dt") -> DataFrame:
    """The rows whose day lies in a period (key, start_date, end_date) of their key."""
    held = periods.select(F.col(key).alias("_key"), "start_date", "end_date")
    holds = (F.col(key) == F.col("_key")) & (F.col("start_date") <= F.col(day)) & (F.col("end_date").isNull() | (F.col("end_date") > F.col(day)))
    return rows.join(held, holds, "left_semi")
