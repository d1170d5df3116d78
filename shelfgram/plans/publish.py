"""Daily runs that readers can rely on: from compressed text directories, and published with
a manifest once every table is written."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.operators import quarantine
from shelfgram.plans.daily import DEFAULT_OPTIONS, DailyRun, ScoringOptions, run_daily
from shelfgram.sources.delimited import read_text_lines
from shelfgram.sources.lines import OPEN_END_DATE, OPEN_PARTITION, as_date
from shelfgram.sources.tables import InputTables, run_dir

#: The tables that a manifest lists, by the names of their text directories, with the stage
#: of the run that writes each.
LISTED_STAGES = {"skuInfo": "items", "TFout": "tf", "IDFout": "idf", "TFIDFout": "weights", "skuout": "scores_text"}


def run_from_text(
    spark: SparkSession,
    catalog: str,
    stock: str,
    day: str | _dt.date,
    out: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DailyRun:
    """The daily run over directories of LZO-compressed text: ``catalog`` has a folder
    dt=<day> for each snapshot day, ``stock`` has dp=, dt= and end_date= folders.

    Only the day's folder and, unless past stock is asked for, that of the open stock rows
    are read. Index side files are skipped. A file that cannot be decompressed fails the run.
    Lines are numbered only where they are set aside.
    """
    day = as_date(day)
    open_end = F.lit(as_date(OPEN_END_DATE))
    current = (F.col("dp") == OPEN_PARTITION) & (F.col("dt") == open_end) & (F.col("end_date") == open_end)

    def lines(numbered: bool) -> tuple[DataFrame, DataFrame]:
        kept = None if options.stock == "as_of" else current
        return (
            read_text_lines(spark, catalog, "lzo", F.col("dt") == F.lit(day), numbered),
            read_text_lines(spark, stock, "lzo", kept, numbered),
        )

    numbered = lines(True)
    set_aside = quarantine.quarantine(quarantine.catalog_quarantine(numbered[0]), quarantine.stock_quarantine(numbered[1]))
    return run_daily(spark, *lines(False), day, out, options, set_aside=set_aside)


def publish_run(
    spark: SparkSession,
    catalog_lines: DataFrame,
    stock_lines: DataFrame,
    day: str | _dt.date,
    root: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Does the daily run in a new folder under ``root`` and then publishes its manifest
    (stage, n_rows, path), with the rows found in each written table.

    Nothing of an earlier run is replaced, and a run that fails publishes nothing, so
    :func:`published_run` gives whole runs only.
    """
    run = f"{root.rstrip('/')}/runs/{as_date(day).isoformat()}-{uuid.uuid4().hex}"
    written = run_daily(spark, catalog_lines, stock_lines, day, run, options)
    rows = []
    for stage, name in LISTED_STAGES.items():
        path = written.path(name)
        table = spark.read.option("lineSep", "\n").text(path) if name == "scores_text" else spark.read.parquet(path)
        rows.append((as_date(day), stage, table.count(), path))
    manifest = spark.createDataFrame(rows, "day date, stage string, n_rows long, path string")
    # One file, which the commit puts in place as a whole.
    manifest.withColumn("published", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_manifests(root))
    return published_run(spark, root, day)


def _manifests(root: str) -> str:
    return f"{root.rstrip('/')}/manifests"


def published_run(spark: SparkSession, root: str, day: str | _dt.date) -> DataFrame:
    """The manifest (stage, n_rows, path) of the day's run that was published last."""
    listed = spark.read.parquet(_manifests(root)).where(F.col("day") == F.lit(as_date(day)))
    newest = listed.groupBy("stage").agg(F.max(F.struct("published", "path", "n_rows")).alias("last"))
    return newest.select("stage", "last.n_rows", "last.path")


def stage_table_manifest(spark: SparkSession, root: str, day: str | _dt.date) -> DataFrame:
    """The tables that a daily run of the day wrote, with their rows and paths, to check the
    run before it is used."""
    tables = InputTables(spark, root)
    return publish_run(spark, tables.catalog_lines(), tables.stock_lines(), day, run_dir(spark, "published", root))
