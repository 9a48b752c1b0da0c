"""Deduplication and top-N per key. Map-side reduction keeps the shuffle small for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_sort_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of the non-key columns that sorts by `order_by`, then by the remainder."""
    return F.struct(
        *dict.fromkeys(name for name in (*order_by, *df.columns) if name not in keys)
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    selected_df = df.groupBy(*keys).agg(
        agg_func(build_sort_struct(df, keys, order_by)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by `order_by`; compacts a changelog into a snapshot."""
    return _select_row_per_key(df, keys, order_by, F.max)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows per key, ordered by `order_by` and numbered from 1 in `rank_col`.

    Spark turns the filter on the row number into a limit per key within every
    input task, before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default).
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_col) <= n)
