"""Alert rules: every rule is evaluated on every record, in one scan and without a shuffle."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from tilth.functions.text import format_float, quote_identifier


@dataclass(frozen=True)
class Threshold:
    """A strict comparison of one measure with a limit. Null and NaN never cross it."""

    measure: str
    comparison: str
    limit: float

    def crossed(self, schema: StructType) -> Column:
        # The float 40.2 exceeds the double 40.2, so cast the limit to the measure's precision.
        sql_type = "FLOAT" if schema[self.measure].dataType == FloatType() else "DOUBLE"
        value = quote_identifier(self.measure)
        limit = f"CAST('{self.limit}' AS {sql_type})"
        # Exclude NaN, which Spark orders above infinity. Unlike `isnan`, this can be pushed down.
        return F.expr(
            f"{value} {self.comparison} {limit} AND {value} <= CAST('inf' AS {sql_type})"
        )


def above(measure: str, limit: float) -> Threshold:
    return Threshold(measure, ">", limit)


def below(measure: str, limit: float) -> Threshold:
    return Threshold(measure, "<", limit)


@dataclass(frozen=True)
class Rule:
    """A rule that fires `alert_type` when `threshold` is crossed and all `also` conditions hold.

    Each additional condition is a threshold or any boolean column. An alert's
    details are `message` followed by the value that crossed the threshold.
    """

    alert_type: str
    threshold: Threshold
    message: str = ""
    also: Sequence[Threshold | Column] = ()

    def fires(self, schema: StructType) -> Column:
        conditions = (
            condition.crossed(schema) if isinstance(condition, Threshold) else condition
            for condition in (self.threshold, *self.also)
        )
        return reduce(operator.and_, conditions)

    def details(self, schema: StructType) -> Column:
        measure = self.threshold.measure
        is_float = schema[measure].dataType == FloatType()
        value = format_float(measure) if is_float else F.col(measure).cast("string")
        return F.concat(F.lit(self.message), value)


# The farm's two default rules. Downstream consumers depend on the message wording.
HEAT_LIMIT = 35
DRYNESS_LIMIT = 20
HEAT_RULE = Rule(
    "HIGH_TEMPERATURE",
    above("temperature", HEAT_LIMIT),
    "Temperatura superior a 35°C: ",
)
DRYNESS_RULE = Rule(
    "LOW_HUMIDITY", below("humidity", DRYNESS_LIMIT), "Humedad inferior al 20%: "
)
STANDARD_RULES = (HEAT_RULE, DRYNESS_RULE)


def violates_any_rule(
    schema: StructType, rules: Sequence[Rule] = STANDARD_RULES
) -> Column:
    """Return a predicate that is true when at least one rule fires on a record of `schema`."""
    return reduce(operator.or_, (rule.fires(schema) for rule in rules))


def detect_alerts(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Return one row per record and fired rule, in rule order, for batch or streaming input.

    The input columns are kept, and `rule_no` (from 0), `alert_type`,
    `observed` and `details` are added.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    schema = df.schema

    def select_by_rule(values: Sequence[Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("rule_no") == i, v) for i, v in enumerate(values))
        )

    rule_results = F.posexplode(F.array(*(rule.fires(schema) for rule in rules)))
    return (
        df.where(violates_any_rule(schema, rules))
        .select("*", rule_results.alias("rule_no", "_fired"))
        .where("_fired")
        .drop("_fired")
        .withColumns(
            {
                "alert_type": select_by_rule(
                    [F.lit(rule.alert_type) for rule in rules]
                ),
                "observed": select_by_rule(
                    [F.col(rule.threshold.measure) for rule in rules]
                ),
                "details": select_by_rule([rule.details(schema) for rule in rules]),
            }
        )
    )
