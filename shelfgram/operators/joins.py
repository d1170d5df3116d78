"""Choosing the join strategy for the weights side from its checked size.

Weights grow with classes times vocabulary, so they may or may not fit in
every executor's memory. ``checked_small`` counts the rows of a materialized
copy and marks the table for broadcast only when the count is within the
limit; beyond it the table is returned as it is and Spark shuffles both
sides. Adaptive execution alone would decide the same only after both sides
had been shuffled, which is the cost the broadcast is meant to avoid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.sources.tables import checkpointed

# Session setting: the most rows a table may have to be broadcast.
MAX_BROADCAST_ROWS_SETTING = "shelfgram.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)))


def checked_small(df: DataFrame, materialize: bool = True) -> tuple[DataFrame, bool]:
    """``(table, small)``: the table (checkpointed first when ``materialize``, so
    counting does not compute it twice), hinted for broadcast when it has at
    most the allowed number of rows."""
    fixed = checkpointed(df) if materialize else df
    small = fixed.count() <= max_broadcast_rows(df)
    return (F.broadcast(fixed) if small else fixed), small
