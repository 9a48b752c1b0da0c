import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, collect_sorted_tuples
from tilth.operators import validation
from tilth.operators.rules import Rule, above, below, detect_alerts
from tilth.operators.transforms import (
    SALES_FEED_TRANSFORMS,
    KeyFromFields,
    Route,
    apply_transforms,
    transforms_from_config,
)
from tilth.plans.ingest import constraint_violations
from tilth.plans.telemetry import telemetry_quarantine

HOT = "Temperatura superior a 35°C: "
DRY = "Humedad inferior al 20%: "


def test_thresholds_are_exclusive_independent_and_reported_in_rule_order(spark):
    rows = [
        (25.0, 30.0),
        (35.0, 20.0),
        (35.1, 30.0),
        (25.0, 19.5),
        (36.0, 10.0),
        (35.000004, 19.999998),
        (math.nan, math.nan),
        (None, -math.inf),
    ]
    readings_df = frame(spark, "temperature FLOAT, humidity FLOAT", rows)
    assert [alert.details for alert in detect_alerts(readings_df).collect()] == [
        HOT + "35.1",
        DRY + "19.5",
        HOT + "36.0",
        DRY + "10.0",
        HOT + "35.000004",
        DRY + "19.999998",
        DRY + "-Infinity",
    ]


def test_threshold_is_compared_at_column_precision(spark):
    readings_df = frame(
        spark, "narrow FLOAT, wide DOUBLE", [(40.2, 40.2), (40.21, 40.2000001)]
    )
    rules = [Rule(column, above(column, 40.2)) for column in readings_df.columns]
    assert collect_sorted_tuples(detect_alerts(readings_df, rules), "details") == [
        ("40.2000001",),
        ("40.21",),
    ]


def test_rule_supports_additional_conditions(spark):
    readings_df = frame(
        spark, "field STRING, level INT", [("north", 1), ("south", 1), ("north", 9)]
    )
    rule = Rule("LOW", below("level", 5), "level ", also=[F.col("field") == "north"])
    assert collect_sorted_tuples(
        detect_alerts(readings_df, [rule]), "field", "details"
    ) == [("north", "level 1")]


def test_validation_reports_only_first_failing_check_per_field(spark):
    rows = [(1, "a1", 5.0), (2, None, math.nan), (3, "a1\n", 10.0)]
    records_df = frame(spark, "no INT, `it's` STRING, level FLOAT", rows)
    checks = [
        *validation.required("it's", "level"),
        validation.matches("it's", r"a\d"),
        validation.finite("level"),
        validation.in_range("level", 5, 10),
    ]
    valid_df, invalid_df = validation.validate_records(records_df, checks)
    assert collect_sorted_tuples(valid_df) == rows[:1]
    assert collect_sorted_tuples(validation.explode_errors(invalid_df, ["no"])) == [
        (2, "it's", "missing"),
        (2, "level", "not_finite"),
        (3, "it's", "bad_pattern"),
        (3, "level", "out_of_range"),
    ]


@pytest.mark.parametrize("plan", [telemetry_quarantine, constraint_violations])
def test_strict_mode_raises_on_invalid_record(spark, awkward_dir, plan):
    with pytest.raises(validation.InvalidRecordsError, match="log_offset="):
        plan(spark, awkward_dir, strict=True)


def test_sales_transforms_set_key_and_route_only_exact_topic_matches(spark):
    topics = ["sales_transactions", "old_sales_transactions", "sales_transactions\n"]
    records_df = frame(
        spark, "topic STRING, transaction_id STRING", [(t, "tx1") for t in topics]
    )
    assert collect_sorted_tuples(
        apply_transforms(records_df, SALES_FEED_TRANSFORMS)
    ) == [
        ("old_sales_transactions", "tx1", "tx1"),
        ("sales-transactions", "tx1", "tx1"),
        ("sales_transactions\n", "tx1", "tx1"),
    ]


def test_route_anchors_all_regex_alternatives(spark):
    records_df = frame(spark, "topic STRING", [("ab",), ("abc",), ("zc",), ("c",)])
    assert collect_sorted_tuples(Route("a(b)|c", "to.$1")(records_df)) == [
        ("abc",),
        ("to.",),
        ("to.b",),
        ("zc",),
    ]


def test_key_from_fields_builds_composite_key(spark):
    keyed_df = KeyFromFields(["b", "a"])(frame(spark, "a INT, b STRING", [(1, "x")]))
    assert keyed_df.first().record_key.asDict() == {"b": "x", "a": 1}


def test_transforms_are_built_from_config():
    config = [
        {"type": "key_from_fields", "fields": ["transaction_id"]},
        {"type": "unwrap_key", "field": "transaction_id"},
        {
            "type": "route",
            "pattern": "sales_transactions",
            "replacement": "sales-transactions",
        },
    ]
    assert transforms_from_config(config) == list(SALES_FEED_TRANSFORMS)
    with pytest.raises(ValueError, match="'mask'"):
        transforms_from_config([{"type": "mask"}])
