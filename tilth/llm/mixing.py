"""Mixing sources to target weights that change in the course of training.

A source's schedule lists its weight at evenly spaced moments from the start of
training (position 0) to its end (position 1), with straight lines in between. The
area under the schedule decides the source's share of all words. The area up to a
position is the demand for the source so far; a document is placed where that
demand reaches it. Everything here is made of built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.text import quote_identifier
from tilth.llm.expressions import bind
from tilth.llm.staging import stored, with_preceding_sums
from tilth.llm.words import sanitize_text, tokenize
from tilth.operators.joins import join_lookup


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal the schedules in `cycle` to the sources of `docs`, by code point with null last."""
    order = [F.col("source").asc_nulls_last()]
    ranked = with_preceding_sums(
        docs.select("source").distinct(), [], order, rank=F.lit(1)
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    turn = (F.col("rank") % len(cycle)).cast("int")
    return ranked.select("source", schedules[turn].alias("schedule"))


def _null_safe_source_key() -> Column:
    """Unlike a null, a struct that holds a null finds its like in a join."""
    return F.struct("source").alias("source_key")


def _row_fingerprint(docs: DataFrame) -> Column:
    """Tells apart rows that differ in any column, whatever the order of the columns."""
    values = [
        F.col(quote_identifier(name)).cast("string") for name in sorted(docs.columns)
    ]
    content = F.xxhash64(*values, *map(F.isnull, values))
    return F.struct("doc_id", content.alias("content")).alias("fingerprint")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Each schedule's `knots`, the `areas` under it up to each knot, and its whole `weight`."""
    given = F.col("schedule").cast("array<double>")
    is_valid = (F.size(given) > 0) & F.forall(
        given, lambda w: (w >= 0) & (w < float("inf"))
    )
    checked = F.when(is_valid & (F.col("count") == 1), given).otherwise(
        F.raise_error(
            F.lit(
                "a source needs one schedule, of finite weights that are not negative"
            )
        )
    )
    knots = F.col("knots")
    pieces = F.size("knots") - 1

    def area(height: Column, i: Column) -> Column:
        heights = F.aggregate(
            F.slice(knots, 1, i + 1), F.lit(0.0), lambda total, w: total + w
        )
        return (heights - (knots[0] + height) / 2) / pieces

    return (
        schedules.groupBy(_null_safe_source_key())
        .agg(F.max("schedule").alias("schedule"), F.count("*").alias("count"))
        .withColumn(
            "knots",
            F.when(F.size(given) == 1, F.concat(checked, given)).otherwise(checked),
        )
        .withColumn("areas", F.transform(knots, area))
        .select(
            "source_key", "knots", "areas", F.element_at("areas", -1).alias("weight")
        )
    )


def _solve_words_per_weight(sources: DataFrame, share: float, ceiling: Column) -> float:
    """The level at which the sources, each stopping at its ceiling, supply the whole budget."""
    level, weight = 0.0, F.col("weight")
    while True:
        is_full = (weight > 0) & (weight * level >= ceiling)
        corpus, supplied, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, ceiling)),
            F.sum(F.when(~is_full, weight)),
        ).first()
        raised = (
            (share * corpus - (supplied or 0)) / open_weight if open_weight else level
        )
        if raised <= level:
            return level
        level = raised


def _solve_schedule_position(demand: Column) -> Column:
    """Where the area under the schedule reaches `demand`: the root of a quadratic in one piece."""
    knots = F.col("knots")
    areas = F.col("areas")
    pieces = F.size("knots") - 1

    def solve(piece: Column) -> Column:
        height = knots[piece]
        slope = knots[piece + 1] - knots[piece]
        rest = (demand - areas[piece]) * pieces
        reached = F.sqrt(F.greatest(height * height + 2 * slope * rest, F.lit(0.0)))
        return (
            piece + F.coalesce(F.try_divide(2 * rest, height + reached), F.lit(0.0))
        ) / pieces

    return bind(
        F.size(F.filter(F.slice(areas, 2, pieces - 1), lambda area: area < demand)),
        solve,
    )


@dataclass(frozen=True)
class Curriculum:
    """A planned mix, without the texts.

    `supply` has a row for each input row: its `row` number, `doc_id`, `source` and
    `size` in words, and its source's `source_size` and `target`. `uses` has a row for
    each time that one is taken: `row`, `doc_id`, `source`, `size`, `epoch` and `position`.
    """

    docs: DataFrame
    supply: DataFrame
    uses: DataFrame

    def order(self) -> DataFrame:
        """The uses, range-sorted by position."""
        return self.uses.orderBy("position", "fingerprint").drop("fingerprint")

    def documents(self) -> DataFrame:
        """The input rows with all their columns, once per use, range-sorted by position."""
        whole = self.docs.select(
            _row_fingerprint(self.docs), F.struct("*").alias("document")
        )
        uses = self.uses.select("fingerprint", "position")
        placed = uses.join(whole.dropDuplicates(["fingerprint"]), "fingerprint")
        return placed.orderBy("position", "fingerprint").select("document.*")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of `share` times the words in `docs`, by each `source`'s `schedule`.

    A source's target stops at `max_epochs` times its size, and the excess goes to
    the others by weight. Its documents are lined up in an order that `seed` fixes,
    once per epoch, and taken whole while their middle lies within the target. It
    thus misses its target by half a document at most, and reruns agree.

    Null is a source like any other. Sources without a schedule, and texts without
    words, are never taken. Repeated rows and null ids are documents of their own.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share cannot be negative, and max_epochs must be at least 1")
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _row_fingerprint(docs),
            _null_safe_source_key(),
            F.size(tokenize(sanitize_text())).cast("long").alias("size"),
        )
    )
    sources = stored(
        sized.groupBy("source_key")
        .agg(F.sum(size).alias("source_size"))
        .join(_integrate_schedules(schedules), "source_key", "left")
        .fillna({"weight": 0.0})
    )
    ceiling = source_size * max_epochs
    level = _solve_words_per_weight(sources, share, ceiling)
    sources = sources.withColumn("target", F.least(F.col("weight") * level, ceiling))

    lot = F.xxhash64(F.lit(seed), "fingerprint")
    lined_up = with_preceding_sums(
        sized, ["source_key"], [lot, "fingerprint", "row"], ahead=size
    )
    middle = F.col("epoch") * source_size + F.col("ahead") + size / 2
    position = _solve_schedule_position(middle / target * F.col("weight"))
    identity = ["row", "fingerprint.doc_id", "source_key.source", "size"]
    uses = (
        join_lookup(lined_up.where(size > 0), sources, ["source_key"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .where(middle < target)
        .select(*identity, "epoch", position.alias("position"), "fingerprint")
    )
    supply = join_lookup(sized, sources, ["source_key"]).select(
        *identity, source_size, target
    )
    return Curriculum(docs, supply, uses)
