"""The daily run: raw snapshot and stock lines to scored items.

``run_daily`` is the whole run with every stage written: quarantined lines,
items, gram counts, tf, idf, weights and scores (Parquet, plus the scores as
tab-separated text). Each stage is read back from its written copy by the
stages after it, so a lost executor costs one stage, and a later job can
restart from any stage. ``DayTables`` gives the same tables lazily, as one
Catalyst plan, for reports that need no written output.

The job functions at the bottom take a Spark session and the folder holding
the input tables; they are what the command line and the query registry call.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.operators import history, prepare, quarantine, scoring, weights
from shelfgram.operators.joins import checked_small
from shelfgram.sources import delimited
from shelfgram.sources.lines import (
    OPEN_PARTITION,
    STOCK,
    as_date,
    open_stock,
    project_catalog,
    project_stock,
    snapshot_day,
    strict_date,
    usable,
)
from shelfgram.sources.tables import InputTables, checkpointed, run_dir, save_and_load, save_table

SCORE_COLUMNS = ("run_date", *ITEM_COLUMNS, "score")


@dataclass(frozen=True)
class ScoringOptions:
    """Everything the run does not read from its inputs.

    n                  n-gram length (2: bigrams)
    keyword            listings whose cleaned name contains it are dropped
    status_code        shelf status that drops a listing (exact match)
    basis              "occurrences" (the project's idf) or "classes" (textbook)
    one_class_per_gram keep each gram's weight only in its greatest class id
    require_station    count only stock rows that name a station
    stock              "open" (current rows) or "as_of" (rows valid on the day)
    """

    n: int = 2
    keyword: str = prepare.TEST_KEYWORD
    status_code: str = prepare.EXCLUDED_STATUS
    basis: str = weights.OCCURRENCES
    one_class_per_gram: bool = False
    require_station: bool = False
    stock: str = "open"

    def __post_init__(self):
        if not isinstance(self.n, int) or self.n <= 0:
            raise ValueError(f"n-gram length must be a positive integer, got {self.n!r}")
        if self.stock not in ("open", "as_of"):
            raise ValueError("stock must be 'open' or 'as_of'")


DEFAULT_OPTIONS = ScoringOptions()


def snapshot_days(catalog_lines: DataFrame) -> list[_dt.date]:
    """Snapshot days present, oldest first (one small aggregate)."""
    return sorted(r[0] for r in catalog_lines.select("dt").distinct().collect() if r[0] is not None)


def resolve_day(catalog_lines: DataFrame, day: str | _dt.date | None, back: int = 0) -> _dt.date:
    """``day`` as a date; when not given, the newest snapshot day present (or the
    one ``back`` days before it among those present, which must exist)."""
    if day is not None:
        return as_date(day)
    days = snapshot_days(catalog_lines)
    if len(days) <= back:
        raise ValueError(f"the catalog has {len(days)} snapshot days, {back + 1} are needed")
    return days[-1 - back]


def catalog_rows(catalog_lines: DataFrame) -> DataFrame:
    """Parsed catalog rows (dt, file, line_no, item_id, name, status, class_id,
    class_name, n_fields) of lines wide enough to parse."""
    return project_catalog(catalog_lines)


def open_stock_rows(stock_lines: DataFrame) -> DataFrame:
    """(item_id, station) of open stock lines wide enough to parse."""
    return project_stock(open_stock(stock_lines))


def stock_rows_valid_on(stock_lines: DataFrame, day: str | _dt.date) -> DataFrame:
    """(item_id, station) of stock lines, open or closed, valid on ``day``: the
    version started on or before the day, and is open or ended after it.
    Lines whose start or end is not a real date are skipped."""
    d = F.lit(as_date(day))
    rows = usable(stock_lines, STOCK, keep=("dp",)).select(
        "dp", "item_id", "station", strict_date("start").alias("start"), strict_date("stop").alias("stop")
    )
    valid = (
        F.col("start").isNotNull()
        & F.col("stop").isNotNull()
        & (F.col("start") <= d)
        & ((F.col("dp") == OPEN_PARTITION) | (F.col("stop") > d))
    )
    return rows.where(valid).select("item_id", "station")


def stock_periods(stock_lines: DataFrame) -> DataFrame:
    """(item_id, start_date, end_date, members): when each item had a valid stock line at any
    station, by the rule of :func:`stock_rows_valid_on`, and at how many."""
    rows = usable(stock_lines, STOCK, keep=("dp",)).select(
        "item_id", "station", strict_date("start").alias("start"), strict_date("stop").alias("_end"), F.col("dp").eqNullSafe(OPEN_PARTITION).alias("_open")
    )
    rows = rows.where("item_id IS NOT NULL AND start IS NOT NULL AND _end IS NOT NULL")
    spans = rows.select("item_id", "station", "start", F.when(~F.col("_open"), F.col("_end")).alias("stop"))
    return history.merged_periods(spans, "item_id", "station")


def stock_for(stock_lines: DataFrame, day: _dt.date | None, options: ScoringOptions) -> DataFrame:
    if options.stock == "as_of":
        return stock_rows_valid_on(stock_lines, day)
    return open_stock_rows(stock_lines)


def items_from_lines(
    catalog_lines: DataFrame,
    stock_lines: DataFrame,
    day: str | _dt.date | None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Items of one snapshot day, or of every day (with a ``dt`` column) when
    ``day`` is None. With the stock of the day, each day's items are joined to the
    periods in which they were in stock, so all days take one job."""
    catalog = catalog_lines if day is None else snapshot_day(catalog_lines, day)
    by = ("dt",) if day is None else ()
    if day is None and options.stock == "as_of":
        if options.require_station:
            raise ValueError("periods in stock do not tell stations apart")
        rows = prepare.filter_catalog(catalog_rows(catalog), options.keyword, options.status_code)
        return history.in_period(prepare.distinct_items(rows, by), stock_periods(stock_lines), "item_id")
    return prepare.build_items(
        catalog_rows(catalog),
        stock_for(stock_lines, day, options),
        keyword=options.keyword,
        status_code=options.status_code,
        with_station=options.require_station,
        by=by,
    )


def fit_items(items: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS, by=()) -> weights.Fit:
    return weights.fit_weights(items, options.n, options.basis, options.one_class_per_gram, by)


def score_fitted(
    items: DataFrame,
    fitted_weights: DataFrame,
    run_date: str | _dt.date | None,
    options: ScoringOptions = DEFAULT_OPTIONS,
    by=(),
    small: bool = True,
) -> DataFrame:
    """(by..., run_date, item columns, score) for items against fitted weights; ``small``
    tells whether these can be broadcast."""
    scored = scoring.score_against(items, fitted_weights, small, options.n, by)
    if by:
        return scored.select(*by, scoring.run_date_literal(run_date).alias("run_date"), *ITEM_COLUMNS, "score")
    return scoring.stamp_run_date(scored.select(*ITEM_COLUMNS, "score"), run_date)


class DayTables:
    """Lazy tables of one day's run; nothing runs until an action."""

    def __init__(
        self,
        tables: InputTables,
        day: str | _dt.date | None = None,
        options: ScoringOptions = DEFAULT_OPTIONS,
        back: int = 0,
    ):
        self.tables = tables
        self.options = options
        self.catalog_lines = tables.catalog_lines()
        self.stock_lines = tables.stock_lines()
        self.day = resolve_day(self.catalog_lines, day, back)

    @cached_property
    def items(self) -> DataFrame:
        return items_from_lines(self.catalog_lines, self.stock_lines, self.day, self.options)

    @cached_property
    def fit(self) -> weights.Fit:
        return fit_items(self.items, self.options)

    @cached_property
    def scores(self) -> DataFrame:
        """The day's scores. Items are checkpointed once (they feed both the fit
        and the scoring) and the weights are broadcast to the scoring join when
        their row count allows it."""
        items = checkpointed(self.items)
        lookup, small = checked_small(fit_items(items, self.options).weights)
        return score_fitted(items, lookup, self.day, self.options, small=small)

    def filtered_catalog(self) -> DataFrame:
        """Items before the stock filter."""
        rows = catalog_rows(snapshot_day(self.catalog_lines, self.day))
        return prepare.distinct_items(
            prepare.filter_catalog(rows, self.options.keyword, self.options.status_code)
        )


class AllDayTables:
    """Lazy tables of every snapshot day at once, keyed by ``dt``: one job fits
    all days, each on its own items."""

    by = ("dt",)

    def __init__(self, tables: InputTables, options: ScoringOptions = DEFAULT_OPTIONS):
        self.tables = tables
        self.options = options
        self.catalog_lines = tables.catalog_lines()
        self.stock_lines = tables.stock_lines()

    @cached_property
    def items(self) -> DataFrame:
        return items_from_lines(self.catalog_lines, self.stock_lines, None, self.options)

    @cached_property
    def fit(self) -> weights.Fit:
        return fit_items(self.items, self.options, self.by)

    @cached_property
    def scores(self) -> DataFrame:
        scored = scoring.score_items(self.items, self.fit.weights, self.options.n, self.by)
        return scored.select(F.col("dt").alias("run_date"), *ITEM_COLUMNS, "score")


@dataclass(frozen=True)
class DailyRun:
    """Where a daily run wrote its stages, and the scores read back."""

    out: str
    day: _dt.date
    scores: DataFrame

    def path(self, stage: str) -> str:
        return f"{self.out}/{stage}"


def run_daily(
    spark: SparkSession,
    catalog_lines: DataFrame,
    stock_lines: DataFrame,
    day: str | _dt.date,
    out: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
    run_date: str | _dt.date | None = None,
    set_aside: DataFrame | None = None,
) -> DailyRun:
    """The whole daily run for snapshot ``day``, writing every stage under ``out``.

    Stages: ``quarantine`` (lines too short to parse, skipped), ``items``,
    ``counts``, ``tf``, ``idf``, ``weights``, ``scores`` (Parquet),
    ``scores_text`` (headerless tab-separated text) and ``scores_rejected``
    (rows the text format cannot hold). Each output is replaced only when it is
    written, and any failing stage raises. The run date defaults to the day.
    ``set_aside`` gives the lines to quarantine where the inputs do not number theirs.

    Weights are read back from their written table, counted, and broadcast to
    the scoring join when they are within the broadcast limit, so the grams of
    every item are looked up where they are produced; above the limit the
    items and the weights of their class meet in one task.
    """
    day = as_date(day)
    run_date = day if run_date is None else as_date(run_date)

    def stage(name: str) -> str:
        return f"{out.rstrip('/')}/{name}"

    if set_aside is None:
        stock_scope = open_stock(stock_lines) if options.stock == "open" else stock_lines
        set_aside = quarantine.quarantine(
            quarantine.catalog_quarantine(snapshot_day(catalog_lines, day)), quarantine.stock_quarantine(stock_scope)
        )
    save_table(set_aside, stage("quarantine"))
    items = save_and_load(items_from_lines(catalog_lines, stock_lines, day, options), stage("items"))
    counts = save_and_load(weights.class_gram_counts(items, options.n), stage("counts"))
    n_classes = weights.class_count(items)
    tf = save_and_load(weights.term_frequency(counts), stage("tf"))
    idf = save_and_load(weights.inverse_frequency(counts, n_classes, options.basis), stage("idf"))
    fitted = weights.tfidf_weights(tf, idf)
    if options.one_class_per_gram:
        fitted = weights.one_class_per_gram(fitted)
    fitted = save_and_load(fitted, stage("weights"))
    lookup, small = checked_small(fitted, materialize=False)
    scores = save_and_load(score_fitted(items, lookup, run_date, options, small=small), stage("scores"))
    rejected = delimited.write_delimited(scores, stage("scores_text"), list(SCORE_COLUMNS))
    save_table(rejected, stage("scores_rejected"))
    return DailyRun(out, day, scores)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables. ``day`` defaults to the newest snapshot
# day present in the catalog table.


def build_items(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The day's stocked, cleaned, filtered and de-duplicated items, written as
    a table; lines too short to parse are skipped and written aside."""
    tables = InputTables(spark, root)
    catalog_lines, stock_lines = tables.catalog_lines(), tables.stock_lines()
    day = resolve_day(catalog_lines, day)
    out = run_dir(spark, "build_items", root, day)
    save_table(
        quarantine.quarantine(
            quarantine.catalog_quarantine(snapshot_day(catalog_lines, day)),
            quarantine.stock_quarantine(open_stock(stock_lines)),
        ),
        f"{out}/quarantine",
    )
    return save_and_load(items_from_lines(catalog_lines, stock_lines, day), f"{out}/items")


def _fit_stage(spark: SparkSession, root: str, day, name: str) -> DataFrame:
    t = DayTables(InputTables(spark, root), day)
    out = run_dir(spark, name, root, t.day)
    items = save_and_load(t.items, f"{out}/items")
    fit = fit_items(items)
    table = {"tf": fit.tf, "idf": fit.idf, "weights": fit.weights}[name.split("_")[-1]]
    return save_and_load(table, f"{out}/{name}")


def fit_term_frequency(spark: SparkSession, root: str, day=None) -> DataFrame:
    """(class_id, gram, tf): each bigram's share of its class's bigram occurrences,
    written as the tf table."""
    return _fit_stage(spark, root, day, "fit_tf")


def fit_inverse_frequency(spark: SparkSession, root: str, day=None) -> DataFrame:
    """(gram, idf) with idf = log10(N / (1 + occurrences)), written as the idf table."""
    return _fit_stage(spark, root, day, "fit_idf")


def fit_weights(spark: SparkSession, root: str, day=None) -> DataFrame:
    """(class_id, gram, tfidf) for every class and bigram, written as the weights table."""
    return _fit_stage(spark, root, day, "fit_weights")


def score_items(spark: SparkSession, root: str, day=None, run_date=None) -> DataFrame:
    """Each item scored against its own class's weights, stamped with the run
    date (the snapshot day unless given)."""
    t = DayTables(InputTables(spark, root), day)
    return score_fitted(t.items, t.fit.weights, t.day if run_date is None else run_date)


def score_catalog(spark: SparkSession, root: str, day: str | _dt.date, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The whole daily run of a snapshot day with every stage written; returns the scores."""
    tables = InputTables(spark, root)
    catalog_lines = tables.catalog_lines()
    day = as_date(day)
    out = run_dir(spark, "score_catalog", root, day, options)
    return run_daily(spark, catalog_lines, tables.stock_lines(), day, out, options).scores


def _variant(spark: SparkSession, root: str, day, back: int = 0, **changes) -> DataFrame:
    t = DayTables(InputTables(spark, root), day, replace(DEFAULT_OPTIONS, **changes), back)
    return t.scores


def score_catalog_one_class_per_gram(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Daily scores where each bigram keeps the weight of its greatest class id only."""
    return _variant(spark, root, day, one_class_per_gram=True)


def score_catalog_class_basis(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Daily scores with textbook idf: log10(N / (1 + classes holding the bigram))."""
    return _variant(spark, root, day, basis=weights.CLASSES)


def score_catalog_require_station(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Daily scores where only open stock rows naming a station make an item stocked."""
    return _variant(spark, root, day, require_station=True)


def score_catalog_trigrams(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Daily scores with character trigrams in fitting and in scoring."""
    return _variant(spark, root, day, n=3)


def score_catalog_as_of(spark: SparkSession, root: str, day=None) -> DataFrame:
    """A past day rescored against the stock rows valid on that day (default:
    the snapshot day before the newest)."""
    return _variant(spark, root, day, back=1, stock="as_of")


def backfill(spark: SparkSession, root: str, days, options: ScoringOptions, name: str) -> DataFrame:
    """The scores of every snapshot day (or of ``days``) in one job, each day fitted on its
    own items, written partitioned by run date.

    One write replaces the folders of the days that have scores, once all are known, and
    those of the other days are emptied: rerunning a day leaves one copy, and other days stay
    as they are. The items of all days are checkpointed once and feed both the fit and the
    scoring; the weights go to the scoring join by broadcast when their row count allows it."""
    all_days = AllDayTables(InputTables(spark, root), options)
    days = snapshot_days(all_days.catalog_lines) if days is None else [as_date(d) for d in days]
    items = checkpointed(all_days.items.where(F.col("dt").isin(days)))
    lookup, small = checked_small(fit_items(items, options, all_days.by).weights)
    scored = scoring.score_against(items, lookup, small, options.n, all_days.by)
    scores = checkpointed(scored.select(F.col("dt").alias("run_date"), *ITEM_COLUMNS, "score"))
    if not days:
        return scores
    out = f"{run_dir(spark, name, root)}/scores"
    scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out)
    for day in sorted(set(days) - {r[0] for r in scores.select("run_date").distinct().collect()}):
        save_table(scores.where("false").drop("run_date"), f"{out}/run_date={day.isoformat()}")
    return spark.read.schema(scores.schema).parquet(out).select(*SCORE_COLUMNS)


def backfill_daily_scores(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The daily scores of every snapshot day against the current stock, written by run date."""
    return backfill(spark, root, days, DEFAULT_OPTIONS, "backfill_daily_scores")


def export_scores_text(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The day's scores written as headerless tab-separated text under
    ``day=<day>`` (replacing only that day), read back and parsed. Rows
    holding a tab, CR or LF are rejected and written aside instead."""
    t = DayTables(InputTables(spark, root), day)
    out = run_dir(spark, "export_scores_text", root)
    text = f"{out}/text/day={t.day.isoformat()}"
    rejected = delimited.write_delimited(checkpointed(t.scores), text, columns=list(SCORE_COLUMNS))
    save_table(rejected, f"{out}/rejected/{t.day.isoformat()}")
    back = delimited.read_delimited(
        spark,
        text,
        [("run_date", 0, "date"), ("item_id", 1), ("name", 2), ("class_id", 3), ("class_name", 4), ("score", 5, "double")],
        min_fields=6,
    )
    return back.select(*SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, with the input tables registered as views under their
# names) stating what the daily jobs return, used by the tests as an
# independent formulation. The day is the newest snapshot day present.

NEWEST_DAY_SQL = "(SELECT max(dt) FROM sku_snapshot_lines)"
PREVIOUS_DAY_SQL = "(SELECT max(dt) FROM sku_snapshot_lines WHERE dt < (SELECT max(dt) FROM sku_snapshot_lines))"


def daily_sql_ctes(
    n: int = 2,
    basis: str = weights.OCCURRENCES,
    require_station: bool = False,
    stock: str = "open",
    one_class_per_gram: bool = False,
    day: str = NEWEST_DAY_SQL,
    items_sql: str | None = None,
) -> str:
    """CTEs ``items``, ``grams``, ``counts``, ``n_classes``, ``tf``, ``stats``,
    ``idf``, ``weights`` and ``scores`` for one day, in DuckDB SQL.
    ``items_sql`` replaces the query that builds the items."""
    if stock == "open":
        stock_ids = """stock_ids AS (
  SELECT DISTINCT f[4] AS item_id FROM (
    SELECT string_split(line, chr(9)) AS f FROM stock_chain_lines
    WHERE dp = 'ACTIVE' AND dt = DATE '4712-12-31' AND end_date = DATE '4712-12-31')
  WHERE len(f) >= 5 {station})""".format(station="AND f[5] <> ''" if require_station else "")
    else:
        stock_ids = """stock_ids AS (
  SELECT DISTINCT f[4] AS item_id FROM (
    SELECT dp, string_split(line, chr(9)) AS f FROM stock_chain_lines)
  WHERE len(f) >= 5
    AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL AND try_strptime(f[8], '%Y-%m-%d') IS NOT NULL
    AND CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) <= (SELECT d FROM day)
    AND (dp = 'ACTIVE' OR CAST(try_strptime(f[8], '%Y-%m-%d') AS DATE) > (SELECT d FROM day)))"""
    spread = "sum(cnt)" if basis == weights.OCCURRENCES else "count(*)"
    weight_rows = (
        "SELECT class_id, gram, tf * idf AS tfidf FROM tf JOIN idf USING (gram)"
        if not one_class_per_gram
        else """SELECT class_id, gram, tfidf FROM (
    SELECT class_id, gram, tf * idf AS tfidf,
           row_number() OVER (PARTITION BY gram ORDER BY class_id DESC) AS r
    FROM tf JOIN idf USING (gram)) WHERE r = 1"""
    )
    if items_sql is None:
        items_sql = """
  SELECT DISTINCT item_id, name, class_id, class_name FROM cat_rows
  WHERE NOT contains(name, '测试') AND regexp_full_match(class_id, '[0-9]+')
    AND status IS DISTINCT FROM '4' AND item_id IN (SELECT item_id FROM stock_ids)"""
    return rf"""WITH day AS (SELECT {day} AS d),
cat_rows AS (
  SELECT f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name,
         f[25] AS status, f[31] AS class_id, f[32] AS class_name
  FROM (SELECT string_split(line, chr(9)) AS f FROM sku_snapshot_lines
        WHERE dt = (SELECT d FROM day))
  WHERE len(f) >= 32),
{stock_ids},
items AS ({items_sql}),
grams AS (
  SELECT item_id, name, class_id, class_name,
         unnest(list_transform(range(1, length(name) + {2 - n}), lambda i: substr(name, i::INTEGER, {n}))) AS gram
  FROM items),
counts AS (SELECT class_id, gram, count(*) AS cnt FROM grams GROUP BY class_id, gram),
n_classes AS (SELECT count(DISTINCT class_id) AS n FROM items),
tf AS (SELECT class_id, gram, cnt / sum(cnt) OVER (PARTITION BY class_id) AS tf FROM counts),
stats AS (SELECT gram, sum(cnt) AS occ, count(*) AS spread FROM counts GROUP BY gram),
idf AS (SELECT gram, log10((SELECT n FROM n_classes) / (1 + {'occ' if spread == 'sum(cnt)' else 'spread'})) AS idf FROM stats),
weights AS ({weight_rows}),
scores AS (
  SELECT (SELECT d FROM day) AS run_date, i.item_id, i.name, i.class_id, i.class_name,
         coalesce(sum(w.tfidf), 0.0) AS score
  FROM items i
  LEFT JOIN grams g ON g.item_id = i.item_id AND g.name = i.name AND g.class_id = i.class_id
                   AND g.class_name = i.class_name
  LEFT JOIN weights w ON w.class_id = g.class_id AND w.gram = g.gram
  GROUP BY ALL)
"""


_CTES = daily_sql_ctes()
ITEMS_SQL = _CTES + "SELECT item_id, name, class_id, class_name FROM items"
TERM_FREQUENCY_SQL = _CTES + "SELECT class_id, gram, tf FROM tf"
INVERSE_FREQUENCY_SQL = _CTES + "SELECT gram, idf FROM idf"
WEIGHTS_SQL = _CTES + "SELECT class_id, gram, tfidf FROM weights"
SCORES_SQL = _CTES + "SELECT * FROM scores"
SCORES_ONE_CLASS_PER_GRAM_SQL = daily_sql_ctes(one_class_per_gram=True) + "SELECT * FROM scores"
SCORES_CLASS_BASIS_SQL = daily_sql_ctes(basis=weights.CLASSES) + "SELECT * FROM scores"
SCORES_REQUIRE_STATION_SQL = daily_sql_ctes(require_station=True) + "SELECT * FROM scores"
SCORES_TRIGRAMS_SQL = daily_sql_ctes(n=3) + "SELECT * FROM scores"
SCORES_AS_OF_SQL = daily_sql_ctes(stock="as_of", day=PREVIOUS_DAY_SQL) + "SELECT * FROM scores"


# Every snapshot day at once, each fitted on its own items.
ALL_DAY_ITEMS_SQL = r"""WITH cat_rows AS (
  SELECT dt, f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name,
         f[25] AS status, f[31] AS class_id, f[32] AS class_name
  FROM (SELECT dt, string_split(line, chr(9)) AS f FROM sku_snapshot_lines) WHERE len(f) >= 32),
stock_ids AS (
  SELECT DISTINCT f[4] AS item_id FROM (
    SELECT string_split(line, chr(9)) AS f FROM stock_chain_lines
    WHERE dp = 'ACTIVE' AND dt = DATE '4712-12-31' AND end_date = DATE '4712-12-31') WHERE len(f) >= 5),
items AS (
  SELECT DISTINCT dt, item_id, name, class_id, class_name FROM cat_rows
  WHERE NOT contains(name, '测试') AND regexp_full_match(class_id, '[0-9]+')
    AND status IS DISTINCT FROM '4' AND item_id IN (SELECT item_id FROM stock_ids)),
grams AS (
  SELECT dt, item_id, name, class_id, class_name,
         unnest(list_transform(range(1, length(name)), lambda i: substr(name, i::INTEGER, 2))) AS gram
  FROM items),
counts AS (SELECT dt, class_id, gram, count(*) AS cnt FROM grams GROUP BY dt, class_id, gram),
n_classes AS (SELECT dt, count(DISTINCT class_id) AS n FROM items GROUP BY dt),
weights AS (
  SELECT c.dt, c.class_id, c.gram,
         c.cnt / sum(c.cnt) OVER (PARTITION BY c.dt, c.class_id)
         * log10(n.n / (1 + sum(c.cnt) OVER (PARTITION BY c.dt, c.gram))) AS tfidf
  FROM counts c JOIN n_classes n USING (dt))
"""

BACKFILL_SCORES_SQL = ALL_DAY_ITEMS_SQL + """SELECT i.dt AS run_date, i.item_id, i.name, i.class_id, i.class_name,
       coalesce(sum(w.tfidf), 0.0) AS score
FROM items i
LEFT JOIN grams g ON g.dt = i.dt AND g.item_id = i.item_id AND g.name = i.name AND g.class_id = i.class_id
                 AND g.class_name = i.class_name
LEFT JOIN weights w ON w.dt = g.dt AND w.class_id = g.class_id AND w.gram = g.gram
GROUP BY ALL"""
