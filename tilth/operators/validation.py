"""Declarative validation checks that split records into valid and invalid sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tilth.functions.text import quote_identifier, quote_string_literal
from tilth.schemas import FRAME_ERROR_STATUSES, record


class InvalidRecordsError(ValueError):
    """Raised in strict mode when a record fails validation."""


@dataclass(frozen=True)
class Check:
    """A rule that marks `field` invalid with `reason` when the SQL predicate `fails` is true."""

    field: str
    reason: str
    fails: str


def required(*fields: str) -> list[Check]:
    return [
        Check(field, "missing", f"{quote_identifier(field)} IS NULL")
        for field in fields
    ]


def finite(field: str) -> Check:
    return Check(
        field,
        "not_finite",
        f"NOT abs(double({quote_identifier(field)})) < double('inf')",
    )


def in_range(field: str, low: float, high: float) -> Check:
    """Require the value to be in the range [low, high)."""
    return Check(
        field,
        "out_of_range",
        f"{quote_identifier(field)} < {low} OR {quote_identifier(field)} >= {high}",
    )


def fits_type(field: str, data_type: DataType) -> Check:
    """Require the value to be castable to `data_type` without overflow."""
    cast_expr = f"try_cast({quote_identifier(field)} AS {data_type.simpleString()})"
    return Check(
        field,
        "out_of_range",
        f"{quote_identifier(field)} IS NOT NULL AND {cast_expr} IS NULL",
    )


def max_length(field: str, max_code_points: int) -> Check:
    return Check(
        field, "too_long", f"char_length({quote_identifier(field)}) > {max_code_points}"
    )


def matches(field: str, pattern: str) -> Check:
    """Require the entire string to match a Java regular expression."""
    anchored_pattern = quote_string_literal(rf"\A(?:{pattern})\z")
    return Check(
        field, "bad_pattern", f"NOT {quote_identifier(field)} RLIKE {anchored_pattern}"
    )


class ValidationResult(NamedTuple):
    """Valid (`clean`) and invalid (`faulty`) records; the latter list their errors in `faults`."""

    clean: DataFrame
    faulty: DataFrame

    def strict(self) -> DataFrame:
        """Return the valid records, or raise `InvalidRecordsError` if any record is invalid."""
        invalid_row = self.faulty.first()
        if invalid_row is not None:
            reasons = ", ".join(
                f"{name} is {reason}" for name, reason in invalid_row.faults
            )
            raise InvalidRecordsError(f"{reasons} in {invalid_row}")
        return self.clean


def with_errors_field(schema: StructType) -> StructType:
    """Return `schema` extended with the `faults` field of invalid records."""
    return record(
        schema, faults=ArrayType(record(field_name=StringType(), reason=StringType()))
    )


def build_error(field: str, reason: Column) -> Column:
    """Build one error struct for the `faults` array."""
    return F.struct(F.lit(field).alias("field_name"), reason.alias("reason"))


def validate_records(records: DataFrame, checks: Sequence[Check]) -> ValidationResult:
    """Split a batch or streaming DataFrame into valid and invalid records using `checks`.

    Only the first failing check is reported for each field. Records decoded
    from frames are also invalid if their `frame_status` is an error status.
    """
    if "frame_status" in records.columns:
        checks = [
            *(
                Check("frame", status, f"frame_status = '{status}'")
                for status in FRAME_ERROR_STATUSES
            ),
            *checks,
        ]
    branches_by_field: dict[str, list[str]] = {}
    for check in checks:
        branches_by_field.setdefault(check.field, []).append(
            f"WHEN {check.fails} THEN named_struct("
            f"'field_name', {quote_string_literal(check.field)}, 'reason', {quote_string_literal(check.reason)})"
        )
    case_exprs = ", ".join(
        f"CASE {' '.join(branches)} END" for branches in branches_by_field.values()
    )
    errors = F.expr(f"array_compact(array({case_exprs}))")
    is_invalid = (
        " OR ".join(f"coalesce({check.fails}, false)" for check in checks) or "false"
    )
    return ValidationResult(
        clean=records.where(f"NOT ({is_invalid})"),
        faulty=records.where(is_invalid).withColumn("faults", errors),
    )


def explode_errors(invalid_records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per validation error, with the `id_columns`, `field_name` and `reason`."""
    return invalid_records.select(*id_columns, F.inline("faults"))
