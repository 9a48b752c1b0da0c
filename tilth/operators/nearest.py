"""Nearest-timestamp (as-of) matching between two event sets, without a pairwise join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.times import floor_to
from tilth.operators.joins import join_lookup


def with_nearest_time(
    events_df: DataFrame,
    other_df: DataFrame,
    key: str,
    time_col: str,
    tolerance_ms: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the key's nearest timestamp in `other_df` within the tolerance, or null.

    The tolerance is inclusive, and ties go to the earlier timestamp. Both sides
    are reduced to distinct timestamps and sorted together in time buckets as
    wide as the tolerance. Each bucket also receives the closest `other_df`
    timestamp from each adjacent bucket.
    """
    tolerance_us = 1000 * tolerance_ms
    bucket_us = max(tolerance_us, 1)

    def select_timestamps(df: DataFrame, is_event: bool) -> DataFrame:
        return df.select(
            key, F.unix_micros(time_col).alias("_at"), F.lit(is_event).alias("is_event")
        )

    bucket = floor_to("_at", bucket_us).alias("stretch")
    adjacent_df = (
        select_timestamps(other_df, False)
        .groupBy(key, bucket)
        .agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
        .selectExpr(
            key,
            f"""stack(2, first, stretch - {bucket_us}, last, stretch + {bucket_us})
                AS (_at, stretch)""",
            "false AS is_event",
        )
    )
    bucketed_df = (
        select_timestamps(events_df, True)
        .union(select_timestamps(other_df, False))
        .distinct()
        .select("*", bucket)
    )

    bucket_window = Window.partitionBy(key, "stretch")
    other_time = F.expr("IF(is_event, NULL, _at)")
    nearest_sql = f"""CASE WHEN _at - earlier <= least({tolerance_us}, later - _at) THEN earlier
                       WHEN later - _at <= {tolerance_us} THEN later END"""
    matches_df = (
        bucketed_df.unionByName(adjacent_df)
        .withColumn("earlier", F.max(other_time).over(bucket_window.orderBy("_at")))
        .withColumn(
            "later", F.min(other_time).over(bucket_window.orderBy(F.desc("_at")))
        )
        .where("is_event")
        .selectExpr(
            key,
            f"timestamp_micros(_at) AS {time_col}",
            f"timestamp_micros({nearest_sql}) AS {output_col}",
        )
        .where(f"{output_col} IS NOT NULL")
    )
    return join_lookup(events_df, matches_df, [key, time_col], "left").select(
        *events_df.columns, output_col
    )
