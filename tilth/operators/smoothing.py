"""Exponential smoothing of long series, computed as parallel running sums."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.operators.series import Series

# A weight below 2^-100 is negligible in double precision; 2^500 is well below overflow.
_DECAY_CUTOFF_BITS = 100
_CHUNK_BITS = 500


def smooth_exponentially(series: Series, value_col: str, weight: float) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average of `value_col`.

    It starts at the first value, then follows `weight * value + (1 - weight) * previous smoothed`.
    Unrolled, this recurrence is a running sum of values scaled by powers of the
    decay. Each series is summed in chunks short enough for those powers to
    stay finite. Each chunk overlaps the previous one by enough rows to include
    every value that still affects the result in double precision.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    overlap = math.ceil(_DECAY_CUTOFF_BITS / -math.log2(decay))
    chunk_size = math.ceil(_CHUNK_BITS / -math.log2(decay))

    chunked_df = (
        series.with_running(_count=(F.sum, F.lit(1)))
        .rows.selectExpr(
            "*",
            f"explode(sequence(_count DIV {chunk_size}, (_count + {overlap}) DIV {chunk_size})) AS _chunk",
        )
        .selectExpr("*", f"_count - _chunk * {chunk_size} AS _step")
    )
    preceding_window = (
        Window.partitionBy(*series.keys, "_chunk")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_value = F.when(F.col("_count") == 1, 1.0).otherwise(weight) * F.col(
        value_col
    )
    scale = F.pow(decay, F.col("_step"))
    decayed_sum = scale * F.coalesce(
        F.sum(weighted_value / scale).over(preceding_window), F.lit(0.0)
    )
    return (
        chunked_df.withColumn("smoothed", weighted_value + decayed_sum)
        .where("_step >= 0")
        .drop("_count", "_chunk", "_step")
    )
