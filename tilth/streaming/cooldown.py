"""Throttle alerts to one notification per sensor, alert type and cooldown period.

Whether an alert triggers a notification depends on the previous notification time,
but no task scans a key's alerts sequentially. Instead, each timestamp's successor
(the first timestamp at least one cooldown later) is computed in parallel. An alert
after a gap of at least one cooldown starts a burst and always triggers a notification.
The remaining notifications are the successor chains within each burst, resolved by
pointer doubling in a number of passes logarithmic in the longest chain's length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import HOUR_MS
from tilth.operators.joins import join_lookup
from tilth.operators.series import BLOCK, Series
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.topics import Destination
from tilth.storage import materialize
from tilth.streaming.carry import VersionedStateTable, union_with_state
from tilth.streaming.runner import Run, start

_KEY = ["sensor_id", "alert_type"]
_INSTANT = [*_KEY, "time_us"]
_ORDER = ["time_us", "is_new", *POSITION_COLUMNS]

# Per-key state: last notification time, alerts suppressed since, and the last alert's position.
_STANDING = """sensor_id STRING, alert_type STRING, notified_us BIGINT, suppressed BIGINT,
    log_partition BIGINT, log_offset BIGINT"""


def _build_alert_events(alerts: DataFrame, state: DataFrame | None) -> Series:
    """Build an ordered event series per key, with each event's alert count in `alerts`.

    A key's last notification is its first event, and the only one for which `is_new` is
    false. Its count includes the alerts suppressed since. Out-of-order alerts that
    precede it are clamped to its timestamp.
    """
    events = alerts.selectExpr(
        *_KEY,
        "unix_micros(record_ts) AS time_us",
        "true AS is_new",
        *POSITION_COLUMNS,
        "1 AS alerts",
    )
    if state is not None:
        events = join_lookup(events, state.select(*_KEY, "notified_us"), _KEY, "left")
        state_exprs = [
            "notified_us AS time_us",
            "false AS is_new",
            "suppressed + 1 AS alerts",
        ]
        events = union_with_state(
            events.withColumn("time_us", F.greatest("time_us", "notified_us")).drop(
                "notified_us"
            ),
            state.selectExpr(*_KEY, *POSITION_COLUMNS, *state_exprs),
        )
    return Series.balanced(materialize(events), _KEY, _ORDER)


def _get_notification_candidates(events: Series, cooldown_us: int) -> DataFrame:
    """Return the first event at each timestamp that could trigger a notification.

    A candidate starts a burst (`opens`), is the successor of a timestamp in its own block,
    or is near a block boundary (`at_seam`), where it may be the successor of a timestamp
    in an earlier block. `before` counts the key's preceding alerts.
    """
    with_running_aggs = events.with_running(
        inclusive=False,
        previous=(F.max, F.col("time_us")),
        before=(F.sum, F.expr("IF(time_us IS NULL, 0, alerts)")),
    )
    block_window = Window.partitionBy(*_KEY, BLOCK).orderBy("time_us")
    before_cooldown_window = block_window.rangeBetween(
        Window.unboundedPreceding, -cooldown_us
    )
    # Timestamps up to this cutoff already have a successor before the current row.
    cutoff_us = F.col("previous") - cooldown_us
    candidates = with_running_aggs.blocked.where(
        "time_us IS DISTINCT FROM previous"
    ).select(
        *_KEY,
        *_ORDER,
        BLOCK,
        F.zeroifnull("before").alias("before"),
        F.expr(f"previous IS NULL OR previous <= time_us - {cooldown_us}").alias(
            "opens"
        ),
        (F.max("time_us").over(before_cooldown_window) > cutoff_us).alias("succeeds"),
        (F.first("previous").over(block_window) > cutoff_us).alias("at_seam"),
    )
    return candidates.where("opens OR succeeds OR at_seam").drop("succeeds")


def _with_successors(candidates: DataFrame, cooldown_us: int) -> DataFrame:
    """Add each candidate's `successor` timestamp and the start time of the key's `next_burst`."""
    target_exprs = {
        "successor": F.col("time_us"),
        "next_burst": F.expr("IF(opens, time_us, NULL)"),
    }
    descending_window = Window.partitionBy(*_KEY, BLOCK).orderBy(F.desc("time_us"))
    after_cooldown_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -cooldown_us
    )
    block_targets = {
        name: F.min(expr).over(after_cooldown_window)
        for name, expr in target_exprs.items()
    }
    linked = materialize(candidates.withColumns(block_targets).drop(BLOCK))

    # Only a block's last rows need a cross-block lookup, against the rows at block boundaries.
    # In descending time order, a probe placed one cooldown after a row directly follows its match.
    age = -F.col("time_us")
    probes = linked.where("successor IS NULL").withColumns(
        {"age": age - cooldown_us, "asks": F.lit(True)}
    )
    boundary_rows = linked.where("at_seam").withColumns(
        {**target_exprs, "age": age, "asks": F.lit(False)}
    )
    with_running_min = Series.balanced(
        probes.unionByName(boundary_rows), _KEY, ["age", "asks"]
    ).with_running(**{name: (F.min, F.col(name)) for name in target_exprs})
    resolved = materialize(with_running_min.rows.where("asks").drop("age", "asks"))
    return linked.where("successor IS NOT NULL").unionByName(resolved).drop("at_seam")


def _follow_successor_chains(linked: DataFrame) -> DataFrame:
    """Return each burst's first row and all rows reachable from it through successor links."""
    in_burst = linked.where("successor IS DISTINCT FROM next_burst")
    pointers = in_burst.selectExpr(*_INSTANT, "successor AS target")
    frontier = in_burst.where("opens").selectExpr(*_KEY, "time_us AS via")
    reached = linked.select(*_INSTANT).limit(0)
    while True:
        # One join both doubles the pointers and advances the frontier, whose rows have no origin.
        first_hops = pointers.toDF(*_KEY, "origin", "via").unionByName(
            frontier, allowMissingColumns=True
        )
        joined = materialize(
            first_hops.join(pointers.toDF(*_KEY, "via", "target"), [*_KEY, "via"])
        )
        newly_reached = joined.where("origin IS NULL")
        if newly_reached.isEmpty():
            break
        reached = reached.union(newly_reached.select(*_KEY, "target"))
        pointers = joined.where("origin IS NOT NULL").select(*_KEY, "origin", "target")
        # A row with no pointer at this distance cannot have one at a greater distance.
        frontier = newly_reached.selectExpr(*_KEY, "stack(2, via, target) AS via")
    successors = linked.where("NOT opens").join(reached, _INSTANT, "left_semi")
    return linked.where("opens").unionByName(successors).drop("opens", "next_burst")


def start_cooldown(
    alerts: DataFrame, notifications: Destination, run: Run, cooldown_ms: int = HOUR_MS
) -> StreamingQuery:
    """Notify on each key's first alert, suppressing alerts for `cooldown_ms` after each notification.

    Batches must arrive in (record_ts, position) order. `suppressed_before` is the
    number of alerts suppressed since the previous notification.
    """
    if cooldown_ms <= 0:
        raise ValueError(f"the cooldown must be positive, not {cooldown_ms}")
    state_table = VersionedStateTable(f"{run.checkpoint}/standings")
    cooldown_us = 1000 * cooldown_ms

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        new_alerts = batch.distinct()
        active_state = None
        idle_state = None
        state = state_table.before(batch.sparkSession, commit_id, _STANDING)
        if state is not None:
            # With ordered input, only a key's last alert can have duplicates in the next batch.
            new_alerts = new_alerts.join(state, list(POSITION_COLUMNS), "left_anti")
            keys = batch.select(*_KEY).distinct()
            active_state, idle_state = (
                state.join(keys, _KEY, how) for how in ("left_semi", "left_anti")
            )
        events = _build_alert_events(new_alerts, active_state)
        linked = _with_successors(
            _get_notification_candidates(events, cooldown_us), cooldown_us
        )
        chain = materialize(_follow_successor_chains(linked))

        previous = chain.selectExpr(
            *_KEY, "successor AS time_us", "before AS before_previous"
        )
        new_notifications = (
            chain.where("is_new")
            .join(previous, _INSTANT, "left")
            .selectExpr(
                *POSITION_COLUMNS,
                *_KEY,
                "timestamp_micros(time_us) AS record_ts",
                "zeroifnull(before - before_previous - 1) AS suppressed_before",
            )
        )
        notifications.publish(new_notifications, commit_id)

        totals = events.rows.groupBy(*_KEY).agg(
            F.sum("alerts").alias("alerts"), F.max(F.struct(*_ORDER)).alias("newest")
        )
        updated_state = (
            chain.where("successor IS NULL")
            .join(totals, _KEY)
            .selectExpr(
                *_KEY,
                "time_us AS notified_us",
                "alerts - before - 1 AS suppressed",
                *(f"newest.{name}" for name in POSITION_COLUMNS),
            )
        )
        state_table.save(union_with_state(updated_state, idle_state), commit_id)

    return start(
        alerts.dropna(subset=_KEY).select(*POSITION_COLUMNS, *_KEY, "record_ts"),
        process_batch,
        run,
    )
