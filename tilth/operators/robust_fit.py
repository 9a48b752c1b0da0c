"""Per-key linear regression with Huber loss, computed from distributed aggregates.

The solver starts from the least-squares fit. Each iteration evaluates a few candidate
fits per key and keeps the best. The candidates are an iteratively reweighted least squares
(IRLS) step, which never increases the loss, longer IRLS steps, and a Newton step, which
converges once the outliers are identified. No task has to hold all of a key's points.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import join_lookup
from tilth.operators.keys import first_per_key
from tilth.storage import materialize

# A fit has converged once its loss is provably within this relative tolerance of the minimum.
TOLERANCE = 2e-4
# A step that moves the line by less than this fraction of delta also indicates convergence.
_MIN_STEP_SIZE = 1e-5
_MAX_ITERATIONS = 1_000

# Per point, `pull` is the residual clipped to [-delta, delta], `weight` is the IRLS weight
# (pull / residual), `slack` is the margin before clipping, and `inlier` is 1 if that margin
# is positive. Each step needs the means of these terms multiplied by powers of the centred x.
_MOMENT_COUNTS = {"pull": 2, "weight": 3, "slack": 3, "inlier": 3}
# Candidate steps, as (weighting term of the correction, step multiplier).
_CANDIDATE_STEPS = (
    ("weight", 1),
    ("weight", 3),
    ("weight", 12),
    ("inlier", 1),
    ("inlier", 0.25),
)


def _weighted_correction_exprs(term: str) -> list[str]:
    """Build SQL for the `term`-weighted linear correction that cancels the clipped residuals.

    The expressions give its slope (`_tilt`), intercept (`_lift`) and maximum magnitude (`_size`).
    """
    m0, m1, m2, slope, intercept = (
        f"{term}{suffix}" for suffix in (0, 1, 2, "_tilt", "_lift")
    )
    return [
        f"try_divide({m0} * pull1 - {m1} * pull0, {m0} * {m2} - {m1} * {m1}) AS {slope}",
        f"try_divide(pull0 - {slope} * {m1}, {m0}) AS {intercept}",
        f"greatest(abs({intercept} + {slope} * low), abs({intercept} + {slope} * high)) AS {term}_size",
    ]


def _select_best_fits(
    points_df: DataFrame, candidates_df: DataFrame, delta: float
) -> DataFrame:
    """Return each key's lowest-loss candidate, with its corrections and an `is_done` flag.

    If the clipped residuals can be cancelled within each point's slack, the adjusted
    values are feasible for the dual problem, and the duality gap bounds the excess loss.
    """
    term_exprs = [
        "y - level - slope * x AS residual",
        f"least(greatest(residual, -{delta}D), {delta}D) AS pull",
        f"{delta}D / greatest(abs(residual), {delta}D) AS weight",
        f"{delta}D - abs(pull) AS slack",
        "sign(slack) AS inlier",
    ]
    agg_exprs = [
        f"avg({' * '.join([term, *'x' * power])}) AS {term}{power}"
        for term, num_moments in _MOMENT_COUNTS.items()
        for power in range(num_moments)
    ]
    agg_exprs += [
        "avg(pull * (residual - pull / 2)) AS mean_loss",
        "min(x) AS low",
        "max(x) AS high",
    ]
    evaluated_df = (
        join_lookup(points_df, candidates_df, ["key"])
        .selectExpr(
            "key",
            "centre",
            "x - centre AS x",
            "y",
            "posexplode(lines) AS (trial, line)",
        )
        .select("*", "line.*")
        .selectExpr("*", *term_exprs)
        .groupBy("key", "centre", "trial", "level", "slope")
        .agg(F.count("*").alias("points"), *map(F.expr, agg_exprs))
    )
    corrections = [
        expr
        for term in ("weight", "slack", "inlier")
        for expr in _weighted_correction_exprs(term)
    ]
    duality_gap = f"{delta} * (slack_lift * pull0 + slack_tilt * pull1) / 2"
    within_tolerance = (
        f"coalesce(slack_size <= 1 AND {duality_gap} <= {TOLERANCE} * mean_loss, false)"
    )
    is_converged = f"{within_tolerance} OR zeroifnull(weight_size) <= {_MIN_STEP_SIZE * delta} AS is_done"
    return first_per_key(evaluated_df, ["key"], ["mean_loss"]).selectExpr(
        "*", *corrections, is_converged
    )


def fit_huber_regression(
    df: DataFrame, key: str, x_col: str, y_col: str, delta: float, min_points: int = 2
) -> DataFrame:
    """Fit a line per key, returning `points`, `intercept`, `slope` and `mean_loss`.

    Only keys with at least `min_points` rows and two distinct x values are fitted.
    The loss is half the squared residual up to `delta` and linear beyond it.
    Rows should include a column that distinguishes duplicate points, such as the log position.
    """
    points_df = df.selectExpr(
        f"{key} AS key",
        f"double({x_col}) AS x",
        f"double({y_col}) AS y",
        "xxhash64(*) AS lot",
    )
    candidates_df = (
        points_df.groupBy("key")
        .agg(
            F.avg("x").alias("centre"),
            F.expr(
                "array(struct(avg(y) AS level, regr_slope(y, x) AS slope)) AS lines"
            ),
            F.expr(f"count(*) >= {min_points} AND min(x) < max(x) AS can_fit"),
        )
        .where("can_fit")
    )
    next_candidates_sql = ", ".join(
        f"struct(level + {multiplier} * zeroifnull({term}_lift) AS level,"
        f" slope + {multiplier} * zeroifnull({term}_tilt) AS slope)"
        for term, multiplier in _CANDIDATE_STEPS
    )
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        best_df = materialize(_select_best_fits(points_df, candidates_df, delta))
        converged_dfs.append(best_df.where("is_done"))
        candidates_df = best_df.where("NOT is_done").selectExpr(
            "key", "centre", f"array({next_candidates_sql}) AS lines"
        )
        if candidates_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs).selectExpr(
                f"key AS {key}",
                "points",
                "level - slope * centre AS intercept",
                "slope",
                "mean_loss",
            )
    raise RuntimeError(f"a fit did not converge in {_MAX_ITERATIONS} passes")
