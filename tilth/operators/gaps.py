"""Inactivity gap detection and sessionization per key.

A time bucket of width `gap` cannot contain a longer period of inactivity.
Events are therefore pre-aggregated on the map side to one span per key and
bucket. Only those spans are sorted, regardless of how many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.functions.times import floor_to


def build_activity_spans(
    events_df: DataFrame,
    key: str,
    time_col: Column,
    gap: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events into gap-free spans from `first` to `last`; `time_col` is an integer."""
    return (
        events_df.groupBy(key, floor_to(time_col, gap).alias("_stretch"))
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), *aggregates)
        .drop("_stretch")
    )


def _span_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("first", "last")


def with_gap_bounds(spans_df: DataFrame, key: str) -> DataFrame:
    """Add `seen`, the key's latest activity so far, and `resumed`, the start of its next span.

    `resumed` is null on a key's final span. Spans may overlap.
    """
    window = _span_window(key)
    return spans_df.withColumns(
        {
            "seen": F.max("last").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "resumed": F.lead("first").over(window),
        }
    )


def with_session_numbers(spans_df: DataFrame, key: str, gap: int) -> DataFrame:
    """Add `session_no`, which increments after inactivity longer than `gap`. Spans may overlap."""
    window = _span_window(key)
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans_df.withColumn(
        "session_no",
        F.count(F.when(F.col("first") - previous_end > gap, True)).over(window),
    )
