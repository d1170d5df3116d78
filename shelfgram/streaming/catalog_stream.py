"""The daily jobs over a stream of catalog lines (Structured Streaming).

Catalog lines arrive as new Parquet files of a line table; the stock chain and
saved weights are static tables read once. Every query keeps a checkpoint, so
a stopped query restarts where it left off, and de-duplicates items with
state: a line delivered twice adds nothing, and one that comes late or out of
order counts as if it had come in time. No watermark drops old days, so the
state grows with the distinct items; it lives in the checkpoint's state store.

Sinks are exactly-once: the file sink for append-only outputs, and
``foreachBatch`` writes keyed by the batch id (a replayed batch overwrites its
own output instead of adding to it) for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import char_ngrams
from shelfgram.operators import prepare, scoring, weights
from shelfgram.operators.joins import checked_small
from shelfgram.plans.daily import (
    ALL_DAY_ITEMS_SQL,
    DEFAULT_OPTIONS,
    ScoringOptions,
    catalog_rows,
    open_stock_rows,
)
from shelfgram.plans.rerun import SAVED_WEIGHTS_SQL, saved_weights
from shelfgram.sources.lines import CATALOG, CATALOG_POSITION, malformed
from shelfgram.sources.tables import CATALOG_LINES, InputTables, checkpointed, run_dir

LINE_TABLE_SCHEMA = "dt date, file string, line_no bigint, line string"
ITEM_SCHEMA = "dt date, item_id string, name string, class_id string, class_name string"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of catalog lines from the Parquet files at ``path`` (a folder
    that receives new files, or a single file, which is read once)."""
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_items(
    lines: DataFrame, stock_lines: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Stream of new items rows (dt, item_id, name, class_id, class_name): each
    distinct row once, the first time it is seen; malformed lines are skipped."""
    rows = prepare.filter_catalog(catalog_rows(lines), options.keyword, options.status_code)
    stock = open_stock_rows(stock_lines)
    if options.require_station:
        stock = prepare.require_station(stock)
    stocked = prepare.keep_stocked(rows, stock)
    return stocked.dropDuplicates(["dt", *ITEM_COLUMNS]).select("dt", *ITEM_COLUMNS)


def _writer(stream: DataFrame, checkpoint: str, once: bool):
    """A stream writer with its checkpoint; ``once`` processes what has arrived
    and stops, otherwise it triggers every 30 seconds."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_build_items(spark, lines, stock_lines, out, checkpoint, once=True) -> StreamingQuery:
    """Append new items rows to the Parquet table ``out``, partitioned by day."""
    writer = _writer(stream_items(lines, stock_lines), checkpoint, once)
    return writer.format("parquet").outputMode("append").partitionBy("dt").start(out)


def start_quarantine(spark, lines, out, checkpoint, once=True) -> StreamingQuery:
    """Append each malformed line position once to the Parquet table ``out``."""
    bad = malformed(lines, CATALOG, keep=CATALOG_POSITION)
    deduped = bad.dropDuplicates(list(CATALOG_POSITION)).select(
        *CATALOG_POSITION, F.col("n_fields").cast("int").alias("n_fields"), "line"
    )
    return _writer(deduped, checkpoint, once).format("parquet").outputMode("append").start(out)


def _add_to_counts(batch: DataFrame, batch_id: int, path: str, n: int) -> DataFrame | None:
    """Add the n-grams of new items to the last counts of their days and return these days'
    counts (dt, class_id, gram, cnt), or None if the batch has no items.

    The sums go into a folder of the batch's own under ``path``. A batch that is repeated after
    a failure starts from the same counts again, so nothing is counted twice. Folders that a
    later batch of the same day has replaced are no longer read. A null gram counts the items
    themselves: a class without n-grams is a class too."""
    spark = batch.sparkSession
    grams = F.concat(F.array(F.lit(None).cast("string")), char_ngrams("name", n))
    new = batch.select("dt", "class_id", F.explode(grams).alias("gram")).groupBy("dt", "class_id", "gram")
    counts = checkpointed(new.agg(F.count(F.lit(1)).alias("cnt")))
    days = [r[0] for r in counts.select("dt").distinct().collect()]
    if not days:
        return None
    if _is_directory(spark, path):
        kept = spark.read.parquet(path).where(F.col("dt").isin(days) & (F.col("batch") < batch_id))
        for day, last in kept.groupBy("dt").agg(F.max("batch")).collect():
            own = kept.where((F.col("dt") == F.lit(day)) & (F.col("batch") == last))
            counts = counts.unionByName(own.select(counts.columns))
    counts = counts.groupBy("dt", "class_id", "gram").agg(F.sum("cnt").alias("cnt"))
    counts.write.mode("overwrite").partitionBy("dt").parquet(f"{path}/batch={batch_id}")
    return spark.read.parquet(f"{path}/batch={batch_id}")


def _replace_days(table: DataFrame, path: str) -> None:
    """Write the days of ``table`` in place of the same days at ``path``."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def start_class_gram_counts(spark, lines, stock_lines, out, checkpoint, once=True, n=2) -> StreamingQuery:
    """Running (dt, class_id, gram, cnt) over the distinct items rows, partitioned by day in
    ``out``. A batch replaces only the days it has items of; what it adds to is kept in
    ``<out>-by-batch``."""
    kept = f"{out.rstrip('/')}-by-batch"

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = _add_to_counts(batch, batch_id, kept, n)
        if counts is not None:
            _replace_days(counts.where("gram IS NOT NULL"), out)

    return _writer(stream_items(lines, stock_lines), checkpoint, once).foreachBatch(publish).start()


def start_fit_weights(spark, lines, stock_lines, out, checkpoint, once=True) -> StreamingQuery:
    """Keep the gram counts of every day under ``out/counts`` and refit ``out/weights`` for
    the days a batch touches, replacing only those days' partitions."""
    by = ("dt",)

    def refit(batch: DataFrame, batch_id: int) -> None:
        counts = _add_to_counts(batch, batch_id, f"{out}/counts", DEFAULT_OPTIONS.n)
        if counts is None:
            return
        held = counts.where("gram IS NOT NULL")
        idf = weights.inverse_frequency(held, weights.class_count(counts, by), DEFAULT_OPTIONS.basis, by)
        _replace_days(weights.tfidf_weights(weights.term_frequency(held, by), idf, by), f"{out}/weights")

    return _writer(stream_items(lines, stock_lines), checkpoint, once).foreachBatch(refit).start()


def start_score_catalog(spark, lines, stock_lines, fixed_weights, out, checkpoint, once=True, n=2) -> StreamingQuery:
    """Score new items rows against a fixed weights table as they arrive; each
    batch's scores go to ``out/batch=<id>``."""
    lookup, small = checked_small(fixed_weights)

    def score(batch: DataFrame, batch_id: int) -> None:
        # Large weights need the batch twice, and it should not be read and de-duplicated twice.
        items = batch if small else checkpointed(batch)
        scored = scoring.score_against(items, lookup, small, n, key=("dt", *ITEM_COLUMNS))
        scored.select("dt", *ITEM_COLUMNS, "score").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _writer(stream_items(lines, stock_lines), checkpoint, once).foreachBatch(score).start()


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables: run the stream over what has arrived,
# stop, and return the output. Running again resumes from the checkpoint.


def _run(spark: SparkSession, root: str, job: str):
    tables = InputTables(spark, root)
    out = run_dir(spark, job, root)
    return tables, line_stream(spark, tables.path(CATALOG_LINES)), out


def _arrived(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's output table; no rows if no item has arrived yet."""
    if not _is_directory(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table.select(*[part.split()[0] for part in schema.split(", ")])


def stream_build_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of every snapshot day, built continuously as catalog lines arrive."""
    tables, lines, out = _run(spark, root, "stream_build_items")
    start_build_items(spark, lines, tables.stock_lines(), f"{out}/items", f"{out}/checkpoint").awaitTermination()
    return _arrived(spark, f"{out}/items", ITEM_SCHEMA)


def stream_quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Malformed catalog lines, set aside continuously as they arrive."""
    _, lines, out = _run(spark, root, "stream_quarantine_malformed")
    start_quarantine(spark, lines, f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    return _arrived(spark, f"{out}/quarantine", "dt date, file string, line_no bigint, n_fields int, line string")


def stream_class_gram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running bigram counts per day and class over the streamed items."""
    tables, lines, out = _run(spark, root, "stream_class_gram_counts")
    start_class_gram_counts(spark, lines, tables.stock_lines(), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return _arrived(spark, f"{out}/counts", "dt date, class_id string, gram string, cnt bigint")


def stream_fit_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each day's class and bigram weights, maintained as catalog lines arrive."""
    tables, lines, out = _run(spark, root, "stream_fit_weights")
    start_fit_weights(spark, lines, tables.stock_lines(), out, f"{out}/checkpoint").awaitTermination()
    return _arrived(spark, f"{out}/weights", "dt date, class_id string, gram string, tfidf double")


def stream_score_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Streamed items scored against the saved weights of an earlier run."""
    tables, lines, out = _run(spark, root, "stream_score_catalog")
    fixed = saved_weights(tables.saved_lines())
    start_score_catalog(
        spark, lines, tables.stock_lines(), fixed, f"{out}/scores", f"{out}/checkpoint"
    ).awaitTermination()
    return _arrived(spark, f"{out}/scores", f"{ITEM_SCHEMA}, score double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final result of each stream equals these batch
# queries over all lines.

STREAM_ITEMS_SQL = ALL_DAY_ITEMS_SQL + "SELECT dt, item_id, name, class_id, class_name FROM items"
STREAM_COUNTS_SQL = ALL_DAY_ITEMS_SQL + "SELECT dt, class_id, gram, cnt FROM counts"
STREAM_WEIGHTS_SQL = ALL_DAY_ITEMS_SQL + "SELECT dt, class_id, gram, tfidf FROM weights"
STREAM_QUARANTINE_SQL = """SELECT DISTINCT dt, file, line_no, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields, line
FROM sku_snapshot_lines WHERE len(string_split(line, chr(9))) < 32"""


STREAM_SCORES_SQL = ALL_DAY_ITEMS_SQL + f""", saved AS ({SAVED_WEIGHTS_SQL})
SELECT i.dt, i.item_id, i.name, i.class_id, i.class_name, coalesce(sum(s.tfidf), 0.0) AS score
FROM items i
LEFT JOIN grams g ON g.dt = i.dt AND g.item_id = i.item_id AND g.name = i.name AND g.class_id = i.class_id
                 AND g.class_name = i.class_name
LEFT JOIN saved s ON s.class_id = g.class_id AND s.gram = g.gram
GROUP BY ALL"""
