"""Character n-grams: code points, stride 1, repeats kept, nothing padded."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfgram.functions.text import char_ngrams, clean_name, is_ascii_digits, gram_total
from shelfgram.operators.ngrams import char_ngrams as ngram_rows

CASES = [
    ("浙江温州皮革厂倒闭了", 3, ["浙江温", "江温州", "温州皮", "州皮革", "皮革厂", "革厂倒", "厂倒闭", "倒闭了"]),
    ("", 2, []),
    ("a", 2, []),
    ("ab", 2, ["ab"]),
    ("aaa", 2, ["aa", "aa"]),
    ("a b", 2, ["a ", " b"]),
    ("a\nb", 2, ["a\n", "\nb"]),
    ("a😀b", 2, ["a😀", "😀b"]),
]


@pytest.mark.parametrize("text,n,grams", CASES)
def test_edge_cases(spark, text, n, grams):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(char_ngrams("t", n).alias("g")).first().g == grams


def test_null_gives_no_rows_or_one_outer_row(spark):
    df = spark.createDataFrame([(None,), ("ab",)], "name string")
    assert ngram_rows(df, "name").count() == 1
    assert ngram_rows(df, "name", outer=True).count() == 2


def test_positions(spark):
    df = spark.createDataFrame([("abc",)], "name string")
    rows = ngram_rows(df, with_position=True).orderBy("pos").collect()
    assert [(r.pos, r.gram) for r in rows] == [(0, "ab"), (1, "bc")]


@pytest.mark.parametrize("n", [0, -1])
def test_non_positive_n_raises(n):
    with pytest.raises(ValueError):
        char_ngrams("t", n)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab 测试😀\n,"), max_size=12), min_size=1, max_size=6), st.integers(1, 4))
def test_count_law(spark, texts, n):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", F.size(char_ngrams("t", n)).alias("k"), gram_total("t", n).alias("m")).collect()
    for r in rows:
        expected = max(len(r.t) - n + 1, 0)
        assert r.k == expected and r.m == expected


def test_clean_name_and_digit_check(spark):
    df = spark.createDataFrame(
        [("测,试\r品\t ", "0715"), ("a，b", "12\n"), (" x ", "１５"), ("y", "")], "n string, c string"
    )
    rows = df.select(clean_name("n").alias("n"), is_ascii_digits("c").alias("ok")).collect()
    assert [r.n for r in rows] == ["测试品 ", "a，b", " x ", "y"]
    assert [r.ok for r in rows] == [True, False, False, False]
