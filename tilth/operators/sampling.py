"""Deterministic stratified sampling by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.keys import top_per_key


def sample_per_key(
    df: DataFrame, key: str, id_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per key, uniformly and without replacement.

    The rows with the lowest hash of `id_cols` are selected, so the sample is independent
    of row order. `weight` is the number of input rows each sampled row represents.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    sampled_df = top_per_key(df, [key], [row_hash, *id_cols], size, "_draw")
    weights_df = df.groupBy(key).agg(
        F.expr(f"count(*) / least(count(*), {size}) AS weight")
    )
    return sampled_df.join(weights_df, key).select(*df.columns, "weight")
