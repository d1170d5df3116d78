"""Character n-grams as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.functions.text import char_ngrams as _ngram_array


def char_ngrams(
    df: DataFrame, col: str = "name", n: int = 2, outer: bool = False, with_position: bool = False
) -> DataFrame:
    """One row per overlapping ``n``-code-point window of ``col`` (stride 1), in a
    ``gram`` column, with ``pos`` (0-based) when ``with_position``.

    Text shorter than ``n`` gives no rows, or one row with a null gram when
    ``outer`` (so the row survives, e.g. to score 0.0). ``n`` of 0 or below
    raises ``ValueError``.
    """
    grams = _ngram_array(col, n)
    if with_position:
        explode = F.posexplode_outer if outer else F.posexplode
        return df.select("*", explode(grams).alias("pos", "gram"))
    explode = F.explode_outer if outer else F.explode
    return df.select("*", explode(grams).alias("gram"))
