"""Intermediate tables staged in the cluster's shared storage to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.storage import (
    ManagedFolder,
    SharedPath,
    get_checkpoint_root,
    materialize,
    create_workspace,
)

# A function that writes a DataFrame to storage and reads it back.
Store = Callable[[DataFrame], DataFrame]

# A table's shuffle files are not needed once it is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_wide_rows(df: DataFrame, path: str) -> None:
    """Write Parquet, checking the page size from the first row since rows can be megabytes each."""
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session config for DataFrames created and written in the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        write_wide_rows(df.select("*"), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to a persistent table that downstream results can depend on."""
    return _write_and_read(df, create_workspace(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    folder = ManagedFolder(SharedPath(spark, f"{get_checkpoint_root(spark)}/tilth"))
    try:
        yield lambda df: _write_and_read(df, f"{folder.location}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys, allowing AQE to split skewed partitions.

    AQE only handles skew if both join sides read directly from a shuffle, so the
    aggregate must be materialized first.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        materialized_df = materialize(agg_df.select("*"))
    return df.join(materialized_df, list(keys), how)


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive running sum per key for each named integer expression in `values`.

    Rows are range-partitioned by key and sort order. Each range is summed independently
    and offset by the totals of the preceding ranges, so no task has to hold an entire
    key. Keys must not be null. `df` is scanned twice and should be cheap to read.
    """
    partitioned_df = stored(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), **values}
        )
    )
    preceding = (Window.unboundedPreceding, -1)
    across_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding)
    within_range = (
        Window.partitionBy("_range", *keys).orderBy(*order_by).rowsBetween(*preceding)
    )

    def running_sum(name: str, window: Window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    offsets_df = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            "_range",
            *keys,
            *(
                running_sum(name, across_ranges).alias(f"_{name}_shift")
                for name in values
            ),
        )
    )
    return (
        partitioned_df.join(offsets_df, ["_range", *keys])
        .withColumns(
            {
                name: running_sum(name, within_range) + F.col(f"_{name}_shift")
                for name in values
            }
        )
        .drop("_range", *(f"_{name}_shift" for name in values))
    )
