"""Record transforms that set a record's key (`record_key`) and destination (`topic`).

A transform is a function from DataFrame to DataFrame that does not modify the
payload. A chain of transforms collapses into a single projection.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyBy:
    """Set the key to the result of a SQL expression, such as a column name, cast to string."""

    expression: str

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.withColumn("record_key", F.expr(self.expression).cast("string"))


@dataclass(frozen=True)
class KeyFromFields:
    """Set the key to a struct of payload fields."""

    fields: Sequence[str]

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.withColumn("record_key", F.struct(*self.fields))


@dataclass(frozen=True)
class UnwrapKey:
    """Replace a struct key with one of its fields."""

    field: str

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "record_key", F.col("record_key").getField(self.field)
        )


@dataclass(frozen=True)
class Route:
    """Rename topics that fully match `pattern`; `$1` refers to the first capture group."""

    pattern: str
    replacement: str

    def __call__(self, records: DataFrame) -> DataFrame:
        anchored_pattern = rf"\A(?:{self.pattern})\z"
        return records.withColumn(
            "topic", F.regexp_replace("topic", anchored_pattern, self.replacement)
        )


_TRANSFORM_TYPES = {
    "key_by": KeyBy,
    "key_from_fields": KeyFromFields,
    "unwrap_key": UnwrapKey,
    "route": Route,
}

# Sets the key and destination topic of rows polled from the sales table.
SALES_FEED_TRANSFORMS = (
    KeyFromFields(["transaction_id"]),
    UnwrapKey("transaction_id"),
    Route("sales_transactions", "sales-transactions"),
)


def transforms_from_config(entries: Iterable[Mapping[str, Any]]) -> list[Transform]:
    """Build transforms from config entries such as `{"type": "unwrap_key", "field": "id"}`."""
    transforms = []
    for entry in entries:
        kwargs = dict(entry)
        transform_type = kwargs.pop("type", None)
        if transform_type not in _TRANSFORM_TYPES:
            raise ValueError(
                f"transform type {transform_type!r} is not one of {sorted(_TRANSFORM_TYPES)}"
            )
        transforms.append(_TRANSFORM_TYPES[transform_type](**kwargs))
    return transforms


def apply_transforms(records: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply the transforms in the order given."""
    return reduce(lambda df, transform: transform(df), transforms, records)
