"""Alert rates for sensor readings under current and candidate thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.text import quote_string_literal
from tilth.functions.times import utc_date
from tilth.operators.keys import top_per_key
from tilth.operators.rules import DRYNESS_RULE, HEAT_RULE, Rule
from tilth.operators.validation import required, validate_records
from tilth.schemas import READING


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Return readings with all required fields, which are the ones evaluated for alerts."""
    return validate_records(readings, required(*READING.names)).clean


def rank_alerting_sensors(readings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top sensors by alert count per UTC day, with their threshold breach rates."""
    is_hot = HEAT_RULE.fires(readings.schema)
    is_dry = DRYNESS_RULE.fires(readings.schema)
    daily = (
        filter_complete_readings(readings)
        .groupBy(utc_date("record_ts").alias("reading_date"), "sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_hot).alias("hot_readings"),
            F.count_if(is_dry).alias("dry_readings"),
            F.count_if(is_hot & is_dry).alias("both_readings"),
        )
        .selectExpr("*", "hot_readings + dry_readings AS alerts")
        .where("alerts > 0")
    )
    order_by = [F.desc("alerts"), "sensor_id"]
    return top_per_key(daily, ["reading_date"], order_by, limit, "day_rank").selectExpr(
        *daily.columns[:2],
        "day_rank",
        *daily.columns[2:],
        "(alerts - both_readings) / readings AS breach_share",
    )


def compare_rules(readings: DataFrame, candidates: Sequence[Rule]) -> DataFrame:
    """Return the alert count, affected sensor count and alert rate for each candidate rule."""
    alert_counts = F.array(
        *(F.count_if(rule.fires(readings.schema)) for rule in candidates)
    )
    per_sensor = (
        filter_complete_readings(readings)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), alert_counts.alias("fired"))
    )
    outcomes_sql = ", ".join(
        f"""struct(
            {quote_string_literal(rule.alert_type)} AS alert_type,
            {rule.threshold.limit} AS threshold,
            coalesce(sum(fired[{i}]), 0) AS alerts,
            count_if(fired[{i}] > 0) AS sensors,
            sum(fired[{i}]) / sum(readings) AS alert_share)"""
        for i, rule in enumerate(candidates)
    )
    return per_sensor.selectExpr(f"array({outcomes_sql}) AS outcomes").select(
        F.inline("outcomes")
    )
