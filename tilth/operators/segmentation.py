"""Change point detection for level shifts in a series, using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Split gains within this relative tolerance are treated as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


def _find_best_split(
    values: np.ndarray, min_points: int, min_shift: float
) -> int | None:
    """Return the number of points left of the best split, or None if no split should be made."""
    n_left = np.arange(min_points, len(values) - min_points + 1)
    if not len(n_left):
        return None
    n_right = len(values) - n_left
    cumsum = np.cumsum(values - values[0])
    shifts = (cumsum[-1] - cumsum[n_left - 1]) / n_right - cumsum[n_left - 1] / n_left
    # The gain is proportional to the split's reduction in the sum of squared deviations.
    gains = n_left * n_right * shifts**2
    best_idx = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    return int(n_left[best_idx]) if abs(shifts[best_idx]) >= min_shift else None


def _find_segments(
    values: np.ndarray, min_points: int, min_shift: float
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], min_points, min_shift)
        if split is None:
            yield start, end
        else:
            pending += [(start + split, end), (start, start + split)]


def segment_by_level_shifts(
    series_df: DataFrame, min_points: int, min_shift: float
) -> DataFrame:
    """Segment each `key`'s `value` series, ordered by an integer `time`, at its level shifts.

    A split leaves at least `min_points` on each side and minimises the squared deviation
    from their means (the earliest wins ties). It is applied if those means differ by at
    least `min_shift`. Each segment has `key`, `first`, `last`, `points` and `mean`.

    Each key is processed in a single task, so resample to a fixed interval
    first: the series length then depends only on the time range.
    """

    def segment_group(points: pa.Table) -> pa.Table:
        points = points.sort_by("time")
        times = points["time"].to_numpy()
        values = points["value"].to_numpy()
        starts, ends = np.array(list(_find_segments(values, min_points, min_shift))).T
        return pa.table(
            {
                "key": points["key"].take(starts),
                "first": times[starts],
                "last": times[ends - 1],
                "points": ends - starts,
                "mean": np.add.reduceat(values, starts) / (ends - starts),
            }
        )

    key_type = series_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, first BIGINT, last BIGINT, points BIGINT, mean DOUBLE"
    return series_df.groupBy("key").applyInArrow(segment_group, schema)
