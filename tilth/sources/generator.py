"""Deterministic synthetic records for load tests.

Every value is a function of the seed, the field name and the row id. The
output is therefore independent of the partition count, and a retried task
produces identical rows.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.times import to_micros
from tilth.schemas import CATEGORIES, DECLARED_RANGES, MEASURES

_FRACTION_BITS = 53


class Domain(Protocol):
    def draw(self, bits: Column) -> Column:
        """Sample a value uniformly from the domain using 64 random bits."""


@dataclass(frozen=True)
class IntegerDomain:
    """Integers in [low, high)."""

    low: int
    high: int
    kind: str = "bigint"

    def draw(self, bits: Column) -> Column:
        return (F.pmod(bits, self.high - self.low) + self.low).cast(self.kind)


@dataclass(frozen=True)
class FloatDomain:
    """32-bit floats in [low, high)."""

    low: float
    high: float

    def draw(self, bits: Column) -> Column:
        step = (self.high - self.low) / 2**_FRACTION_BITS
        value = F.shiftrightunsigned(bits, 64 - _FRACTION_BITS) * step + self.low
        # Clamp the value, since casting to 32 bits could round up to the exclusive upper bound.
        max_value = float(np.nextafter(np.float32(self.high), np.float32(self.low)))
        return F.least(value, F.lit(max_value)).cast("float")


@dataclass(frozen=True)
class CategoricalDomain:
    """A fixed set of categorical values."""

    values: Sequence

    def draw(self, bits: Column) -> Column:
        return F.get(
            F.lit(list(self.values)), F.pmod(bits, len(self.values)).cast("int")
        )


@dataclass(frozen=True)
class IdentifierDomain:
    """A fixed prefix followed by `length` characters from `alphabet`."""

    prefix: str
    alphabet: str
    length: int

    def draw(self, bits: Column) -> Column:
        alphabet = F.lit(self.alphabet)
        substr_len = F.lit(1)
        hashes = (F.xxhash64(bits, F.lit(position)) for position in range(self.length))
        chars = (
            F.substr(alphabet, F.pmod(h, len(self.alphabet)) + 1, substr_len)
            for h in hashes
        )
        return F.concat(F.lit(self.prefix), *chars)


TELEMETRY_DOMAINS = {
    "sensor_id": IdentifierDomain("sensor_", string.digits, 3),
    "timestamp_ms": IntegerDomain(*DECLARED_RANGES["timestamp_ms"]),
    **{measure: FloatDomain(*DECLARED_RANGES[measure]) for measure in MEASURES},
}

TRANSACTION_DOMAINS = {
    "transaction_id": IdentifierDomain("tx", "123456789", 5),
    "product_id": IdentifierDomain("prod_", "123456789", 3),
    "category": CategoricalDomain(CATEGORIES),
    "quantity": IntegerDomain(*DECLARED_RANGES["quantity"], kind="int"),
    "price": FloatDomain(*DECLARED_RANGES["price"]),
}


def _generate_records(
    ids: DataFrame, domains: Mapping[str, Domain], key: str, seed: int
) -> DataFrame:
    columns = {
        name: domain.draw(F.xxhash64(F.lit(seed), F.lit(name), "row_id"))
        for name, domain in domains.items()
    }
    record_key = F.col(key).cast("string").alias("record_key")
    return ids.withColumns(columns).select("row_id", record_key, *domains)


def generate(
    spark: SparkSession,
    domains: Mapping[str, Domain],
    key: str,
    num_rows: int,
    seed: int,
) -> DataFrame:
    """Generate `num_rows` records with a zero-based `row_id`, keyed by the `key` column."""
    return _generate_records(spark.range(num_rows).toDF("row_id"), domains, key, seed)


def generate_stream(
    spark: SparkSession,
    domains: Mapping[str, Domain],
    key: str,
    rows_per_batch: int,
    seed: int,
) -> DataFrame:
    """Return the same records as `generate`, as an unbounded stream."""
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    return _generate_records(
        rate_df.select(F.col("value").alias("row_id")), domains, key, seed
    )


def with_log_columns(
    records: DataFrame, num_partitions: int, start: datetime, rows_per_second: float
) -> DataFrame:
    """Add log columns to generated records, simulating keyed publishing at a constant rate."""
    micros_sql = f"{to_micros(start)} + bigint(row_id * {1e6 / rows_per_second}D)"
    return records.selectExpr(
        f"pmod(xxhash64(record_key), {num_partitions}) AS log_partition",
        "row_id AS log_offset",
        f"timestamp_micros({micros_sql}) AS record_ts",
        "* EXCEPT (row_id)",
    )
