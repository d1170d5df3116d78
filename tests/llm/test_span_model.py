from pyspark.sql import functions as F

from shelfgram.llm import personal_data


def test_every_span_is_learned_from(spark, monkeypatch):
    learned = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum("spans")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    # Addresses and numbers made up for the test.
    text = F.concat(F.lit("to n"), "id", F.lit("@box.example of "), F.col("id") + 1000000, F.lit("-55"))
    documents = spark.range(30_000).select(text.alias("text"))
    assert personal_data.fit_span_model(personal_data.with_candidates(documents)) is not None
    every, *folds = learned
    assert every == 60_000
    # For the threshold, each span is scored by trees that were fitted on the other fold.
    assert len(folds) == 2 and sum(folds) == 60_000 and min(folds) > 29_000
