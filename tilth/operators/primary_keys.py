"""Primary key conflict detection for incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import join_lookup
from tilth.schemas import POSITION_COLUMNS


def mark_key_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `held_by` and `is_replay` to incoming log records with the columns of `existing_df`.

    For each key, an existing row takes precedence, then the record at the lowest
    log position. `held_by` is null for an accepted record; otherwise it gives the
    source of the winning row, 'table' or 'log'. `is_replay` indicates whether a
    conflicting record equals the winning row in all of the table's columns.
    """
    values = F.struct(*(name for name in existing_df.columns if name not in keys))
    position = F.struct(*POSITION_COLUMNS)
    candidates_df = incoming_df.select(
        *keys, position.alias("position"), values.alias("values")
    ).unionByName(
        existing_df.select(*keys, values.alias("values")), allowMissingColumns=True
    )
    # Existing rows have a null position, which sorts first. Only duplicate keys are joined back.
    winners_df = (
        candidates_df.groupBy(*keys)
        .agg(
            F.min(F.struct("position", "values")).alias("_holder"),
            F.count("*").alias("_claims"),
        )
        .where("_claims > 1")
    )
    is_conflict = F.col("_claims").isNotNull() & ~F.col("_holder.position").eqNullSafe(
        position
    )
    return join_lookup(incoming_df, winners_df, keys, "left").select(
        *incoming_df.columns,
        F.when(
            is_conflict, F.expr("IF(_holder.position IS NULL, 'table', 'log')")
        ).alias("held_by"),
        F.when(is_conflict, F.col("_holder.values") == values).alias("is_replay"),
    )
