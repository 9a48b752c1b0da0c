"""Fleet-level sensor analytics: data quality, clock skew, shared outages and similar sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import in_declared_range
from tilth.functions.times import DAY_MS, MINUTE_MS, floor_to, part_of_day
from tilth.operators import validation
from tilth.operators.clustering import k_means
from tilth.operators.components import connected_components
from tilth.operators.gaps import build_activity_spans, with_gap_bounds
from tilth.operators.joins import join_lookup
from tilth.operators.medians import lower_median
from tilth.operators.neighbours import nearest_neighbours
from tilth.schemas import DECLARED_RANGES, MEASURES, READING
from tilth.storage import materialize

# Checks for every constraint declared by the reading schema.
READING_CHECKS = (
    *validation.required(*READING.names),
    *(validation.finite(measure) for measure in MEASURES),
    *(
        validation.in_range(name, *DECLARED_RANGES[name])
        for name in ("timestamp_ms", *MEASURES)
    ),
    validation.matches("sensor_id", "sensor_[0-9]{3,}"),
)

# A gap longer than this between a sensor's readings counts as an outage.
OUTAGE_GAP_MS = 90 * MINUTE_MS


def estimate_clock_skew(
    readings: DataFrame, tolerance_ms: int = MINUTE_MS
) -> DataFrame:
    """Estimate each sensor's skew as the median of in-range `timestamp_ms` minus publish time."""
    clock_diff = F.expr("timestamp_ms - unix_millis(record_ts)")
    skew = F.when(in_declared_range("timestamp_ms"), clock_diff).alias("skew")
    skews = readings.where("sensor_id IS NOT NULL").select("sensor_id", skew)
    counts = skews.groupBy("sensor_id").agg(
        F.count("*").alias("records"), F.expr("count_if(skew IS NULL) AS implausible")
    )
    return counts.join(
        lower_median(skews, ["sensor_id"], "skew"), "sensor_id", "left"
    ).selectExpr(
        *counts.columns,
        "median AS median_skew_ms",
        f"coalesce(abs(median) > {tolerance_ms}, false) AS is_skewed",
    )


def _build_recovery_edges(recoveries: DataFrame, tolerance_ms: int) -> DataFrame:
    """Build enough edges to connect all sensors that recover within `tolerance_ms` of each other.

    Recoveries in the same time bucket of that width are all connected, so each
    only needs an edge to the bucket's minimum sensor id, plus one to the previous
    bucket's if it is close enough to the last recovery there. This produces at
    most two edges per recovery.
    """
    bucket_ms = tolerance_ms + 1
    bucketed = recoveries.withColumn("slot", floor_to("at_ms", bucket_ms))
    anchors = (
        bucketed.groupBy("slot")
        .agg(F.min("sensor_id").alias("anchor"), F.max("at_ms").alias("last_ms"))
        .withColumn("slot", F.expr(f"explode(array(slot, slot + {bucket_ms}))"))
    )
    edges = join_lookup(bucketed, anchors, ["slot"]).where(
        f"at_ms - last_ms <= {tolerance_ms}"
    )
    return edges.select("sensor_id", "anchor")


def find_outage_groups(
    readings: DataFrame, outage_gap_ms: int = OUTAGE_GAP_MS, tolerance_ms: int = 100
) -> DataFrame:
    """Group sensors into connected components, linking those that recover from outages together."""
    keyed_readings = readings.where("sensor_id IS NOT NULL")
    spans = build_activity_spans(
        keyed_readings, "sensor_id", F.unix_millis("record_ts"), outage_gap_ms
    )
    # One row per recovery, plus one row with a null timestamp per sensor.
    events = materialize(
        with_gap_bounds(spans, "sensor_id")
        .where(f"resumed IS NULL OR resumed - seen > {outage_gap_ms}")
        .selectExpr("sensor_id", "resumed AS at_ms")
    )
    labels = connected_components(
        _build_recovery_edges(events.where("at_ms IS NOT NULL"), tolerance_ms)
    )
    members = materialize(
        events.where("at_ms IS NULL")
        .join(labels.withColumnRenamed("node", "sensor_id"), "sensor_id", "left")
        .selectExpr("sensor_id", "coalesce(component, sensor_id) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("sensor_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def find_climate_neighbours(
    readings: DataFrame, k: int = 5, day_parts: int = 4
) -> DataFrame:
    """Find each sensor's nearest neighbours by mean temperature and humidity per UTC day part."""
    measures = ("temperature", "humidity")
    mean_exprs = [
        f"avg(IF(part = {i}, {name}, NULL))"
        for i in range(day_parts)
        for name in measures
    ]
    profiles = (
        readings.where(F.col("sensor_id").isNotNull() & in_declared_range(*measures))
        .withColumn(
            "part", part_of_day(F.unix_millis("record_ts"), DAY_MS // day_parts)
        )
        .groupBy(F.col("sensor_id").alias("id"))
        .agg(F.expr(f"array_compact(array({', '.join(mean_exprs)})) AS vector"))
        .where(F.size("vector") == len(mean_exprs))
    )
    neighbours = nearest_neighbours(profiles, len(mean_exprs), k)
    return neighbours.toDF("sensor_id", "peer_rank", "peer_id", "distance")


def cluster_sensors(
    readings: DataFrame, num_clusters: int = 5, min_readings: int = 30
) -> DataFrame:
    """Cluster sensors with k-means on their mean in-range temperature, humidity and fertility."""
    features = dict(
        zip(("mean_temperature", "mean_humidity", "mean_fertility"), MEASURES)
    )
    sensors = (
        readings.where(F.col("sensor_id").isNotNull() & in_declared_range(*MEASURES))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(measure).alias(name) for name, measure in features.items()),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )
    return k_means(sensors, list(features), num_clusters)
