"""Human-readable formatting, and quoting for generated SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_FLOAT_DIGITS = 9


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_float(col_name: str) -> Column:
    """Format a 32-bit float column as the shortest string that round-trips: 35.1, 36.0, 1.0E7.

    A plain cast works for typical magnitudes. In scientific notation, JVMs before
    version 19 may print more digits than needed, so those values use the lowest
    precision that parses back to the same float.
    """
    value = quote_identifier(col_name)
    string_cast = f"CAST({value} AS STRING)"
    candidates = (
        f"format_string('%.{precision}E', {value})"
        for precision in range(1, _MAX_FLOAT_DIGITS)
    )
    when_clauses = " ".join(
        f"WHEN CAST({expr} AS FLOAT) = {value} THEN {expr}" for expr in candidates
    )
    return F.expr(f"""CASE WHEN abs({value}) BETWEEN 1E-4 AND 1E7 OR isnan({value})
                   OR abs({value}) IN (0, double('inf')) THEN {string_cast}
            ELSE regexp_replace(CASE {when_clauses} END, 'E[+]?(-?)0*', 'E$1') END""")
