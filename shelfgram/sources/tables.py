"""The folder of input tables a job reads, and the stage tables it writes.

An input folder holds one Parquet table per input, named ``<table>.parquet``.
Stage tables are Parquet too: every stage of a run is written once and read
back by the stages after it, which cuts the lineage (a lost executor reruns
one stage, not the whole run) and lets a stopped run restart from its last
written stage.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CATALOG_LINES = "sku_snapshot_lines"
STOCK_LINES = "stock_chain_lines"
SAVED_LINES = "rerun_text_lines"

# Session setting naming the folder where jobs write their stage tables and
# streaming checkpoints. When it is unset, a folder under the session's
# checkpoint directory is used.
WORK_DIR_SETTING = "shelfgram.work.dir"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the session has
    cores (a small table stored as one file or row group), so that parsing and
    tokenizing run on every core. Large inputs already arrive split and are
    returned unchanged. Rows are placed by a hash of ``keys``, which is
    deterministic when a task is retried."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class InputTables:
    """Read access to the input tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def catalog_lines(self) -> DataFrame:
        return self.table(CATALOG_LINES)

    def stock_lines(self) -> DataFrame:
        return self.table(STOCK_LINES)

    def saved_lines(self) -> DataFrame:
        return self.table(SAVED_LINES)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    Taken from the ``shelfgram.work.dir`` setting, else from the session's
    checkpoint directory. Only a local session with neither set gets a fresh
    temporary folder (which is then also made its checkpoint directory); on a
    cluster a missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    configured = spark.conf.get(WORK_DIR_SETTING, None)
    checkpoint = spark.sparkContext.getCheckpointDir()
    if configured:
        if not checkpoint:
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured.rstrip("/")
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/shelfgram"
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="shelfgram-")
        spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
        spark.conf.set(WORK_DIR_SETTING, local)
        return local
    raise RuntimeError(
        "no shared folder for stage tables: set spark.checkpoint.dir or "
        f"{WORK_DIR_SETTING} to a folder every executor can reach"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's shared checkpoint
    directory (resolved as in :func:`work_dir`), cutting its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """Folder of one job's outputs, fixed for the same job, inputs and parameters,
    so a rerun replaces (or, for streams, resumes) the earlier output."""
    tag = hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{tag}"


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_and_load(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a stage table and continue from the written copy."""
    save_table(df, path, partition_by)
    return load_table(df.sparkSession, path)


def save_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write several stage tables as ``<root>/<name>``, each replacing its own
    earlier copy only."""
    for name, df in tables.items():
        save_table(df, f"{root.rstrip('/')}/{name}")


def load_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read back stage tables written by :func:`save_tables`."""
    return {name: load_table(spark, f"{root.rstrip('/')}/{name}") for name in names}
