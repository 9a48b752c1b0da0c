"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from tilth.functions.text import quote_identifier
from tilth.storage import estimate_size_bytes, materialize

ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
# Skewed keys are broadcast as a hash and a count, so the list stays under 200 kB.
MAX_SKEWED_KEYS = 10_000

_FIELD_BYTES = 8


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [str(_FIELD_BYTES * (1 + len(df.columns)))]
    for field in df.schema:
        if not isinstance(field.dataType, (BooleanType, NumericType, TimestampType)):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, rows_per_salt: int
) -> DataFrame:
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    skewed_keys_df = F.broadcast(
        df.groupBy(key_hash)
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_SKEWED_KEYS)
        .selectExpr(
            "_key_hash", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        df.select("*", key_hash)
        .join(skewed_keys_df, "_key_hash", "left")
        .select(*df.columns, F.pmod(F.xxhash64(*df.columns), num_salts).alias("_salt"))
    )
    replicated_lookup_df = (
        lookup_df.select("*", key_hash)
        .join(skewed_keys_df, "_key_hash", "left")
        .select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, avoiding skewed tasks.

    A lookup within the session's broadcast threshold is broadcast, so `df`
    is not shuffled. Spark estimates an aggregate to be about as large as its
    input, so a lookup that appears too large is first materialized and measured.

    Above the threshold, each skewed key is salted in proportion to its row
    count, and only those keys' lookup rows are replicated. The salt is a hash
    of the row, so it is deterministic across task retries. Identical rows get
    the same salt, so `df` should include a distinguishing column, such as the
    log position.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot keep unmatched lookup rows: {how}")
    threshold = _get_broadcast_threshold(df)
    if estimate_size_bytes(lookup_df) <= threshold:
        return df.join(lookup_df, list(keys), how)
    if threshold > 0:
        lookup_df = materialize(lookup_df)
        if _measure_size_bytes(lookup_df) <= threshold:
            return df.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, list(keys), how, rows_per_salt)
