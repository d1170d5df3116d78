"""Headerless tab-separated text files, plain or LZO-compressed.

The format has no quoting or escaping: a field is whatever lies between two
tabs. Spark's CSV reader and writer trim, quote and unescape, which would
corrupt grams such as ``" a"``, so these readers and writers work on whole
lines with the text source and split or join them with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from shelfgram.functions.text import field, split_fields

# Codec class for ``.lzo`` files written by the lzop tool; it ships with Spark.
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"
# Characters a field may not hold, because the format cannot escape them.
FORBIDDEN_IN_FIELD = r"[\t\r\n]"


def _reader(spark: SparkSession, compression: str | None):
    # Lines end at LF only: a bare CR is data (item names can hold one), while
    # the default reader would also break lines there.
    reader = spark.read.option("lineSep", "\n")
    if compression is None:
        return reader
    if compression.lower() not in ("lzo", "lzop", LZOP_CODEC.lower()):
        raise ValueError(f"unsupported compression {compression!r}; use None or 'lzo'")
    # Register the codec for this read only, and skip the ``.lzo.index`` side
    # files that indexing tools leave next to the data. A damaged file is an
    # error, whatever the session says.
    reader = reader.option("ignoreCorruptFiles", "false")
    return reader.option("io.compression.codecs", LZOP_CODEC).option("pathGlobFilter", "*.lzo")


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    compression: str | None = None,
    partition_filter: Column | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Lines of text files as a line table: directory partition columns, ``file``,
    ``line_no`` (0-based within its file) and ``line``.

    Line numbers come from a prefix sum over file splits, so large splittable
    files are numbered without funnelling a file through one task: each split
    is counted in parallel, the per-file offsets are summed over the (small)
    table of splits, and every line adds its offset to its place in its split.
    ``partition_filter`` prunes directories before the lines are numbered.
    A job that needs no line numbers passes ``numbered=False``: ``line_no`` is
    then null and the files are read once, without a shuffle.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = _reader(spark, compression).text(paths)
    if partition_filter is not None:
        raw = raw.where(partition_filter)
    partition_cols = [c for c in raw.columns if c != "value"]
    if not numbered:
        return raw.select(
            *partition_cols,
            F.col("_metadata.file_name").alias("file"),
            F.lit(None).cast("long").alias("line_no"),
            F.col("value").alias("line"),
        )
    return _numbered(raw).select(*partition_cols, "file", "line_no", "line")


def _numbered(raw: DataFrame) -> DataFrame:
    """Lines of a text scan with ``_path``, ``file``, ``line_no`` and ``line``."""
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = located.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        (
            F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_lines")
        ).alias("_offset"),
    )
    line_no = F.col("_offset") + F.col("_seq") - F.col("_first")
    return located.join(offsets, ["_path", "_block"]).withColumn("line_no", line_no).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[tuple[str, int] | tuple[str, int, DataType | str]],
    min_fields: int | None = None,
    on_malformed: str = "fail",
    compression: str | None = None,
) -> DataFrame:
    """Read headerless tab-separated text by field position.

    ``columns`` lists ``(name, position)`` or ``(name, position, type)``; text
    stays untrimmed and unquoted, other types are cast (``1.0E-4`` reads as a
    double). A line with fewer than ``min_fields`` fields (by default, one
    more than the highest position) fails the job under ``on_malformed="fail"``
    and is skipped under ``"drop"``. Directory partition columns are kept.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    specs = [(c[0], c[1], c[2] if len(c) > 2 else StringType()) for c in columns]
    width = min_fields if min_fields is not None else max(pos for _, pos, _ in specs) + 1
    raw = _reader(spark, compression).text(list(paths) if not isinstance(paths, str) else paths)
    partition_cols = [c for c in raw.columns if c != "value"]
    split = raw.select(*partition_cols, split_fields("value").alias("_f"), "value")
    if on_malformed == "drop":
        split = split.where(F.size("_f") >= width)
        strict = False
    else:
        # A filter is evaluated whatever columns are asked for, by a count too.
        short = F.raise_error(F.concat(F.lit(f"line with fewer than {width} fields: "), F.col("value")))
        split = split.where(F.when(F.size("_f") < width, short.cast("boolean")).otherwise(True))
        strict = True
    return split.select(
        *partition_cols, *[_typed(field("_f", pos), t, strict).alias(name) for name, pos, t in specs]
    )


def _typed(value: Column, dtype: DataType | str, strict: bool) -> Column:
    if _is_string(dtype):
        return value
    return value.cast(dtype) if strict else value.try_cast(dtype)


def _is_string(t: DataType | str) -> bool:
    return isinstance(t, StringType) or (isinstance(t, str) and t.lower() == "string")


def read_compressed(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[tuple[str, int] | tuple[str, int, DataType | str]],
    min_fields: int | None = None,
    on_malformed: str = "fail",
) -> DataFrame:
    """:func:`read_delimited` over LZO-compressed ``.lzo`` files."""
    return read_delimited(spark, paths, columns, min_fields, on_malformed, compression="lzo")


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def delimited_lines(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that can be written as tab-separated lines and rows
    that cannot.

    Returns ``(lines, rejected)``: ``lines`` has a ``value`` column (plus the
    columns not written, so they can serve as partitions), ``rejected`` the
    original rows whose text holds a tab, CR or LF. Dates are written
    ``yyyy-MM-dd`` and doubles in Java's round-tripping form; a null becomes an
    empty field so that later columns do not shift.
    """
    columns = list(columns or df.columns)
    texts = [F.coalesce(_as_text(df, c), F.lit("")) for c in columns]
    bad = F.lit(False)
    for t in texts:
        bad = bad | t.rlike(FORBIDDEN_IN_FIELD)
    flagged = df.withColumn("_reject", bad)
    lines = flagged.where(~F.col("_reject")).select(*keep, F.concat_ws("\t", *texts).alias("value"))
    rejected = flagged.where(F.col("_reject")).drop("_reject")
    return lines, rejected


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    replace: str = "all",
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as headerless tab-separated text at ``path``.

    ``columns`` gives the field order (default: all columns but the partition
    ones). ``replace="all"`` replaces earlier output, ``"partitions"`` replaces
    only the partition directories being written. Rows that the format cannot
    hold are not written; they are returned as a DataFrame (read it, or save
    it, to see what was set aside).
    """
    if replace not in ("all", "partitions"):
        raise ValueError("replace must be 'all' or 'partitions'")
    columns = list(columns or [c for c in df.columns if c not in partition_by])
    lines, rejected = delimited_lines(df, columns, keep=partition_by)
    writer = lines.select(*partition_by, "value").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if compression is not None:
        writer = writer.option("compression", LZOP_CODEC if compression.lower() in ("lzo", "lzop") else compression)
    writer.text(path)
    return rejected


def union_sources(spark: SparkSession, paths: Sequence[str], compression: str | None = None) -> DataFrame:
    """Read several directories as one UNION ALL of lines, tagging each line with
    the name of the directory it came from (``source``), its file and its number there."""
    lines = _numbered(_reader(spark, compression).text(list(paths)))
    return lines.select(F.regexp_extract("_path", r"([^/]+)/[^/]+$", 1).alias("source"), "file", "line_no", "line")
