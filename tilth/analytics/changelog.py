"""Audit and aggregate the sales summary changelog, which holds multiple versions per window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.analytics.sales import WINDOW_KEY
from tilth.functions.numeric import is_finite
from tilth.functions.times import DAY_MS, HOUR_MS, floor_to
from tilth.operators.keys import last_per_key
from tilth.operators.series import Series
from tilth.operators.validation import required, validate_records
from tilth.operators.windows import WINDOW_MS
from tilth.schemas import SUMMARY


def audit_changelog(changelog: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Run data quality checks and return one row per record and failed check (`finding`).

    Each version is compared with the previous version of the same window.
    """
    complete, incomplete = validate_records(
        changelog.drop("record_ts"), required(*SUMMARY.names)
    )
    versions = Series.balanced(complete, WINDOW_KEY, ["log_offset"]).with_neighbours(
        quantity_before=("total_quantity", -1), revenue_before=("total_revenue", -1)
    )
    checks = {
        "bad_window": f"""window_start % {window_ms} != 0
                          OR NOT try_subtract(window_end, window_start) <=> {window_ms}""",
        "bad_key": "NOT record_key <=> category",
        "quantity_fell": "total_quantity < quantity_before",
        "unchanged": "total_quantity = quantity_before AND total_revenue = revenue_before",
    }
    checks_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return (
        versions.rows.selectExpr(
            "log_offset", f"explode(array({checks_sql})) AS finding", *WINDOW_KEY
        )
        .where("finding IS NOT NULL")
        .union(incomplete.selectExpr("log_offset", "'incomplete'", *WINDOW_KEY))
    )


def roll_up_changelog(changelog: DataFrame) -> DataFrame:
    """Aggregate the latest valid version of each window into hourly and daily totals.

    A null category marks the total across all categories.
    """
    valid = validate_records(changelog, required(*SUMMARY.names)).clean.where(
        is_finite("total_revenue")
    )
    latest = last_per_key(
        valid.select(*WINDOW_KEY, "log_offset", "total_quantity", "total_revenue"),
        WINDOW_KEY,
        ["log_offset"],
    )
    periods = latest.withColumns(
        {
            "hour": floor_to("window_start", HOUR_MS),
            "day": floor_to("window_start", DAY_MS),
        }
    )
    grouping_sets = [["hour", "category"], ["hour"], ["day", "category"], ["day"]]
    return (
        periods.groupingSets(grouping_sets, "hour", "day", "category")
        .agg(
            F.count("*").alias("minute_windows"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .selectExpr(
            "IF(hour IS NULL, 'day', 'hour') AS grain",
            "coalesce(hour, day) AS period_start",
            "* EXCEPT (hour, day)",
        )
    )
