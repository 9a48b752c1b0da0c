"""Numeric validation and conversion, including non-finite floats and byte-encoded decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, NumericType, StructField

from tilth.functions.text import quote_identifier
from tilth.schemas import DECLARED_RANGES, PRICE

_MAX_LONG_DIGITS = 18


def is_finite(*col_names: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.expr(
        " AND ".join(
            f"abs(double({quote_identifier(name)})) < double('inf')"
            for name in col_names
        )
    )


def in_declared_range(*col_names: str) -> Column:
    """Return true where every column is within its range in `DECLARED_RANGES`."""
    bounds = ((name, *DECLARED_RANGES[name]) for name in col_names)
    conditions = (f"{name} >= {low} AND {name} < {high}" for name, low, high in bounds)
    return F.expr(" AND ".join(conditions))


def _require_long_precision(decimal_type: DecimalType) -> None:
    if decimal_type.precision > _MAX_LONG_DIGITS:
        raise ValueError(
            f"decimal bytes hold up to {_MAX_LONG_DIGITS} digits, not {decimal_type}"
        )


def decimal_from_bytes_sql(expr: str, decimal_type: DecimalType) -> str:
    """Build SQL to decode big-endian two's-complement bytes of any length as an unscaled decimal.

    The result is null if the input is empty or the value overflows `decimal_type`.
    """
    _require_long_precision(decimal_type)
    hex_digits = f"hex({expr})"
    fits_long = f"length({expr}) BETWEEN 1 AND 8 OR {hex_digits} RLIKE '^(0*[0-7]|F*[89A-F]).{{15}}$'"
    sign_extended = (
        f"right(concat(IF({expr} >= X'80', repeat('F', 16), ''), {hex_digits}), 16)"
    )
    unscaled = (
        f"CASE WHEN {fits_long} THEN CAST(conv({sign_extended}, 16, -10) AS BIGINT) END"
    )
    scale_factor = f"{Decimal(1).scaleb(-decimal_type.scale):f}BD"
    unscaled_decimal = f"try_cast({unscaled} AS DECIMAL({decimal_type.precision}, 0))"
    return f"CAST({unscaled_decimal} * {scale_factor} AS {decimal_type.simpleString()})"


def decimal_to_bytes_sql(expr: str, decimal_type: DecimalType) -> str:
    """Build SQL to encode a decimal's unscaled value as minimal big-endian two's complement."""
    _require_long_precision(decimal_type)
    hex_digits = (
        f"lpad(hex(CAST({expr} * {10**decimal_type.scale} AS BIGINT)), 16, '0')"
    )
    sign_padding = "^((00)+(?=[0-7])|(FF)+(?=[89A-F]))"
    return f"unhex(regexp_replace({hex_digits}, '{sign_padding}', ''))"


def decimal_from_bytes(col_name: str, decimal_type: DecimalType = PRICE) -> Column:
    """Decode a binary column: hex 04D2 is 12.34, FB2E is -12.34; null if empty or on overflow."""
    return F.expr(decimal_from_bytes_sql(quote_identifier(col_name), decimal_type))


def decimal_to_bytes(col_name: str, decimal_type: DecimalType = PRICE) -> Column:
    """Encode a decimal column: 1.28 is hex 0080, -1.28 is 80 and zero is 00."""
    return F.expr(decimal_to_bytes_sql(quote_identifier(col_name), decimal_type))


def to_exact_number(field: StructField, decimal_type: DecimalType = PRICE) -> Column:
    """Return decimals and byte-encoded decimals as exact decimals, and other numbers as doubles.

    The conversion depends on the field's data type, so a non-numeric field
    raises `TypeError` before any rows are read.
    """
    if isinstance(field.dataType, BinaryType):
        return decimal_from_bytes(field.name, decimal_type)
    if isinstance(field.dataType, DecimalType):
        return F.col(quote_identifier(field.name))
    if isinstance(field.dataType, NumericType):
        return F.col(quote_identifier(field.name)).cast("double")
    raise TypeError(
        f"field '{field.name}' is {field.dataType.simpleString()}, not a number or decimal bytes"
    )


def to_double(field: StructField, decimal_type: DecimalType = PRICE) -> Column:
    """Convert a numeric field or byte-encoded decimal to the nearest double."""
    return to_exact_number(field, decimal_type).cast("double")
