"""Finding and redacting personal data, with Spark's own functions throughout.

Generators propose spans with high recall: patterns for mail addresses, IP
addresses, cards and phone numbers, and two loose ones that overlap them. Spans
that meet their kind's rule are always kept. Boosted trees learn from these what
personal data looks like by format and context, with and without the signs that
their rule asks for, and add loose spans that score above a threshold. The threshold is
calibrated on all spans, each scored by trees that were not fitted on it. Loose spans
that look like personal data without those signs, or that a word announces, are no
counterexamples. The fitted trees become one SQL expression, so a document is searched
within its own row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns of each kind, in the order in which spans are listed. A match starts at the
#: start of a run of its first characters, or where the last match ended, and takes such
#: runs whole: the search stays linear in long unbroken texts, and needs no stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A longest run of digits with single separators; shorter runs are no card.
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "handle": r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++",
    "number": r"[+(]?[0-9][\x20().0-9-]{5,}[0-9]",
}
#: What every span of any pattern holds somewhere; texts without it are not searched.
SIGNS = r"@|[0-9][\x20().0-9-]+[0-9]"
#: Characters of context before and after a span.
CONTEXT = 24
#: Matches that are placed at a time.
GROUP = 500
#: Folds of the spans for the calibration of the threshold.
FOLDS = 2
#: Share of the spans of each kind of personal data that the threshold must let pass.
RECALL = 0.95
#: Least probability of an added span, whatever the calibration says.
LEAST_PROBABILITY = 0.5


def _holds(value: Column, characters: str) -> Column:
    """How many of the characters a value has."""
    return F.length(F.regexp_replace(value, f"[^{characters}]", ""))


def _meets_rule(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(kind == "email")


def _starts(gaps: Column, lengths: Column) -> Column:
    """Where each of some values starts, each behind its gap. Adding to an array copies it,
    so the values are placed in groups of GROUP first."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        return F.struct((start + pair["length"]).alias("at"), F.concat(state["starts"], F.array(start)).alias("starts"))

    def append(state: Column, group: Column) -> Column:
        moved = F.transform(group["starts"], lambda start: state["at"] + start)
        return F.struct((state["at"] + group["at"]).alias("at"), F.concat(state["starts"], moved).alias("starts"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(lengths)), lengths, lambda gap, length: F.struct(gap.alias("gap"), length.alias("length")))
    firsts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
    groups = F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, F.lit(GROUP)), empty, place))
    return F.aggregate(groups, empty, append, lambda state: state["starts"])


def _spans(kind: str, found: Column, gaps: Column, starts: Column) -> Column:
    """The matches of a pattern with their places and the texts around them."""

    def span(value: Column, i: Column) -> Column:
        start = F.get(starts, i)
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"),
            F.coalesce(_meets_rule(kind, value), F.lit(False)).alias("sure"),
        )

    return F.transform(found, span)


def with_candidates(documents: DataFrame) -> DataFrame:
    """Adds `sure`, the spans that meet their kind's rule, and `loose`, other candidates
    that overlap none of them."""
    patterns = PATTERNS | LOOSE_PATTERNS
    text = F.when(F.col("text").rlike(SIGNS), F.col("text")).otherwise("")
    searched = documents.withColumn("_searched", text)
    searched = searched.withColumns(
        {f"_found_{k}": F.regexp_extract_all("_searched", F.lit(p), F.lit(0)) for k, p in patterns.items()}
    )
    nothing = F.array().cast("array<string>")
    searched = searched.withColumns(
        {
            f"_gaps_{k}": F.when(F.size(f"_found_{k}") > 0, F.split("_searched", p, -1)).otherwise(nothing)
            for k, p in patterns.items()
        }
    )
    searched = searched.withColumns(
        {f"_starts_{k}": _starts(F.transform(f"_gaps_{k}", F.length), F.transform(f"_found_{k}", F.length)) for k in patterns}
    )
    spans = [_spans(k, F.col(f"_found_{k}"), F.col(f"_gaps_{k}"), F.col(f"_starts_{k}")) for k in patterns]
    searched = searched.withColumn("_spans", F.concat(*spans))
    searched = searched.withColumn("_sure", F.filter("_spans", lambda s: s["sure"]))
    loose = F.filter(
        "_spans",
        lambda s: s["kind"].isin(*LOOSE_PATTERNS)
        & ~F.exists("_sure", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])),
    )
    return searched.select(*documents.columns, F.col("_sure"), loose.alias("_loose"))


def features(span: Column) -> dict[str, Column]:
    """Numbers that describe a span's format and its context."""
    value, before, after = span["value"], span["before"], span["after"]
    words = r"(?i)(mail|phone|tel|call|fax|card|visa|address|contact|account|server|host)"
    found = {
        "length": F.length(value),
        "digits": _holds(value, "0-9"),
        "letters": _holds(value, "A-Za-z"),
        "dots": _holds(value, "."),
        "at_signs": _holds(value, "@"),
        "hyphens": _holds(value, r"\-"),
        "spaces": _holds(value, r"\x20"),
        "brackets": _holds(value, "()"),
        "plus": _holds(value, "+"),
        "digits_before": _holds(before, "0-9"),
        "digits_after": _holds(after, "0-9"),
        "touches_word": (before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")).cast("int"),
        "named": before.rlike(words).cast("int"),
    }
    return {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in found.items()}


def _tree(node, names: list[str], values: dict[str, Column]) -> Column:
    """A regression tree's value as nested conditions."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    low = values[names[split.featureIndex()]] <= float(split.threshold())
    return F.when(low, _tree(node.leftChild(), names, values)).otherwise(_tree(node.rightChild(), names, values))


def _unsigned(span: Column) -> Column:
    """A span's value without the signs that its rule asks for: a phone number as written
    within its country, a mail address without the endings of its domain."""
    value = span["value"]
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]?(?=[(0-9])", "")
    host = F.regexp_replace(value, r"(@[^.]*)\..*", "$1")
    return F.when(span["kind"] == "phone", national).when(span["kind"] == "email", host).otherwise(value)


def _format(value: Column) -> Column:
    """A value with its digits and runs of letters made alike; null for digits alone,
    which could be any number."""
    alike = F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[A-Za-z]+", "a")
    return F.when(value.rlike("[^0-9]"), alike)


class SpanModel:
    """Boosted trees over span features, with the probability a span must reach."""

    def __init__(self, model, names: list[str]):
        self.model, self.names, self.threshold = model, names, LEAST_PROBABILITY

    def probability(self, values: dict[str, Column]) -> Column:
        """For a span with these `features`."""
        trees = zip(self.model.treeWeights, self.model.trees)
        margin = reduce(
            lambda a, b: a + b, [F.lit(w) * _tree(t._call_java("rootNode"), self.names, values) for w, t in trees]
        )
        return 1 / (1 + F.exp(-2 * margin))


def _fit_trees(rows: DataFrame, names: list[str]) -> SpanModel | None:
    """Trees fitted on counted spans; None where all have the same label."""
    if rows.select("label").distinct().count() < 2:
        return None
    # A span that is shown in two forms counts half in each.
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features", (F.col("halves") / 2).alias("spans"))
    return SpanModel(GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="spans").fit(vectors), names)


def fit_span_model(candidates: DataFrame) -> SpanModel | None:
    """Trees fitted on all spans of `with_candidates`, with a threshold calibrated on all of
    them: for this, the spans of each fold are scored by trees fitted on the other folds.
    Spans with the same features are counted and make one row. None where all of them meet
    a rule or none does, as nothing can be learned from these."""
    spans = candidates.select(F.explode(F.concat("_sure", "_loose")).alias("span"))
    span = F.col("span")
    fold = F.pmod(F.xxhash64("span.value", "span.before", "span.after"), F.lit(FOLDS)).alias("fold")
    two_forms = span["sure"] & (_unsigned(span) != span["value"])
    halves = F.when(two_forms, 1).otherwise(2).alias("halves")
    forms = F.when(two_forms, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spans = spans.select("span", fold, halves, F.explode(forms).alias("unsigned"))
    spans = spans.withColumn("span", span.withField("value", F.when(F.col("unsigned"), _unsigned(span)).otherwise(span["value"])))
    values = features(span)
    names = list(values)
    rows = spans.select(
        span["kind"].alias("kind"), "unsigned", _format(span["value"]).alias("format"), span["sure"].cast("double").alias("label"),
        "fold", "halves", *(v.alias(k) for k, v in values.items()),
    )
    rows = rows.groupBy(*(c for c in rows.columns if c != "halves")).agg(F.sum("halves").alias("halves")).checkpoint()
    formats = rows.where("unsigned").select(F.col("format").alias("personal")).distinct()
    alike = (F.col("label") == 0) & (F.col("format") == F.col("personal"))
    fitted = rows.where("label = 1 OR named = 0").join(F.broadcast(formats), alike, "left_anti").checkpoint()
    model = _fit_trees(fitted, names)
    if model is None:
        return None
    others = [_fit_trees(fitted.where(F.col("fold") != k), names) or model for k in range(FOLDS)]
    columns = {k: F.col(k) for k in names}
    scores = F.coalesce(*(F.when(F.col("fold") == k, other.probability(columns)) for k, other in enumerate(others)))
    passed = F.percentile(scores, 1 - RECALL, F.col("halves")).alias("passed")
    least = rows.where("label = 1").groupBy("kind", "unsigned").agg(passed).agg(F.min("passed")).first()[0]
    model.threshold = max(LEAST_PROBABILITY, least or 0.0)
    return model


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Adds `_sure` and `_added`, each document's spans of personal data by the rules and
    by the trees."""
    candidates = with_candidates(documents)
    model = fit_span_model(with_candidates(documents.select("text")))
    if model is None:
        added = F.slice("_loose", 1, 0)
    else:
        added = F.filter("_loose", lambda s: model.probability(features(s)) >= model.threshold)
    return candidates.withColumn("_added", added).drop("_loose")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def redacted(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data in `text` replaced by its kind in
    square brackets; overlapping spans make one. Other columns stay as they are."""
    found = with_personal_data(documents)
    spans = F.array_sort(
        F.transform(F.concat("_sure", "_added"), lambda s: F.struct(s["start"], s["stop"], s["kind"]))
    )

    def rest(at: Column, length: Column) -> Column:
        return F.substring(F.col("text"), at + 1, length)

    def replace(state: Column, span: Column) -> Column:
        mark = F.concat(state["out"], rest(state["at"], span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"), F.when(apart, mark).otherwise(state["out"]).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, replace, lambda s: F.concat(s["out"], rest(s["at"], F.length("text"))))
    text = F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*documents.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of the `documents` table.

    Spans are listed as kind:start:stop in characters, by kind and then place; those
    the trees add follow. Null and empty texts have none.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_personal_data(documents)

    def count(kind: str) -> Column:
        return F.size(F.filter("_sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("_sure")), 256).alias("base_sha256"),
        _listed(F.concat("_sure", "_added")).alias("spans"),
    )
