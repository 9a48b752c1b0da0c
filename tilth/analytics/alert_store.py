"""Query the alert document store and reconcile it with the alert log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import join_lookup
from tilth.operators.keys import build_sort_struct
from tilth.operators.rules import DRYNESS_RULE, HEAT_RULE
from tilth.schemas import ALERT, ALERT_DOCUMENT, POSITION_COLUMNS


def count_documents(documents: DataFrame) -> DataFrame:
    """Return a single row with the total document count and counts by alert type."""
    hot_count_sql = f"count_if(alert_type = '{HEAT_RULE.alert_type}')"
    dry_count_sql = f"count_if(alert_type = '{DRYNESS_RULE.alert_type}')"
    return documents.selectExpr(
        "count(*) AS documents",
        f"{hot_count_sql} AS high_temperature",
        f"{dry_count_sql} AS low_humidity",
        f"count(*) - {hot_count_sql} - {dry_count_sql} AS other_types",
    )


def _newest(documents: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    """Return the top `limit` documents by `order_by` descending, with a 1-based `recency` rank."""
    latest = documents.orderBy(*map(F.desc, order_by)).limit(limit)
    sorted_docs = F.sort_array(
        F.collect_list(build_sort_struct(documents, [], order_by)), asc=False
    )
    ranked = latest.agg(sorted_docs.alias("listed")).select(F.posexplode("listed"))
    return ranked.selectExpr("col.*", "pos + 1 AS recency")


def get_latest_documents(documents: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest documents by ID, assuming IDs increase with insertion time."""
    latest = _newest(documents.select("doc_id", *ALERT.names), ["doc_id"], limit)
    return latest.select("doc_id", "recency", *ALERT.names)


def get_latest_deliveries(documents: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest documents from a store populated by the sensor pipeline.

    Documents are ranked by reading timestamp, then log position and rule number.
    The `documents` column holds the store's total document count.
    """
    with_rule_no = documents.selectExpr(
        "*", "try_cast(split_part(doc_id, ':', 3) AS INT) AS rule_no"
    )
    total = F.lit(documents.count()).cast("long").alias("documents")
    latest = _newest(with_rule_no, ["record_ts", *POSITION_COLUMNS, "rule_no"], limit)
    return latest.select("doc_id", "recency", "record_ts", *ALERT.names, total)


def compare_with_end_offsets(log: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare each log partition's document count with its end offset (total alerts published)."""
    published = log.selectExpr(
        "log_partition", "log_offset + 1 AS next_offset", "0 AS stored"
    )
    return (
        published.union(documents.selectExpr("log_partition", "NULL", "1"))
        .groupBy("log_partition")
        .agg(
            F.expr("coalesce(max(next_offset), 0) AS end_offset"),
            F.sum("stored").alias("documents"),
        )
        .selectExpr(
            "*", "documents - end_offset AS difference", "difference = 0 AS in_sync"
        )
    )


def compute_delivery_backlog(log: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the complete alerts past the highest stored offset in each log partition.

    This distinguishes writer lag from data loss.
    """
    max_offsets = documents.groupBy("log_partition").agg(
        F.max("log_offset").alias("stored_through")
    )
    alerts = (
        log.dropna(subset=ALERT.names).select(*POSITION_COLUMNS, "record_ts").distinct()
    )
    is_pending = "coalesce(log_offset > stored_through, true)"
    return (
        join_lookup(alerts, max_offsets, ["log_partition"], "left")
        .groupBy("log_partition", "stored_through")
        .agg(
            F.expr(f"count_if({is_pending}) AS waiting_alerts"),
            F.expr(f"min(IF({is_pending}, record_ts, NULL)) AS waiting_since"),
        )
    )


def plan_repairs(log: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per complete alert whose document is missing, duplicated or mismatched.

    Deduplication keeps the document with the lowest ID at each log position.
    The `alert` column holds its expected field values.
    """
    alert_struct = F.struct(*ALERT.names)
    alerts = log.dropna(subset=ALERT.names).select(
        *POSITION_COLUMNS, alert_struct.alias("alert")
    )
    docs_with_position = documents.dropna(subset=list(POSITION_COLUMNS))
    stored = docs_with_position.select(
        *POSITION_COLUMNS, "doc_id", alert_struct.alias("stored")
    )
    return (
        alerts.unionByName(stored, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.min("doc_id").alias("kept_doc_id"),
            F.expr("count(doc_id) = 0 AS is_inserted"),
            F.expr("greatest(count(doc_id) - 1, 0) AS deleted_documents"),
            F.expr(
                "coalesce(min_by(stored, doc_id) != max(alert), false) AS is_restored"
            ),
            F.max("alert").alias("alert"),
        )
        .where(
            "alert IS NOT NULL AND (is_inserted OR deleted_documents > 0 OR is_restored)"
        )
    )


def apply_repairs(documents: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the documents with the inserts, deletes and updates from `plan_repairs` applied."""
    unchanged = join_lookup(
        documents, repairs.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
    )
    # Suffix new IDs: the alert may be missing because its default ID belongs to another document.
    doc_id = F.coalesce(
        "kept_doc_id", F.concat_ws(":", *POSITION_COLUMNS, F.lit("repair"))
    ).alias("doc_id")
    repaired = repairs.select(doc_id, *POSITION_COLUMNS, "alert.*")
    return repaired.unionByName(unchanged).select(*ALERT_DOCUMENT.names)
