"""Order-dependent operations on per-key series that may be too long for one task.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in one task. A
`Series` splits each key's rows into consecutive blocks, evaluates the window on
the blocks in parallel, and then corrects the results at block boundaries using
a few rows per block. The results match those of the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.storage import materialize

BLOCK = "_block"

# The size of balanced blocks, and the width of blocks of log offsets.
ROWS_PER_BLOCK = 1 << 15

# An aggregate that can be applied to its own partial results: F.sum, F.min or F.max.
MergeableAggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Series:
    """Rows in a total `order` per `keys`, with a `BLOCK` column non-decreasing in that order."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_block(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_id: Column,
    ) -> "Series":
        """Assign blocks using an expression that is non-decreasing in `order`."""
        return cls(rows.withColumn(BLOCK, block_id), keys, order)

    @classmethod
    def by_width(
        cls, rows: DataFrame, keys: Sequence[str], order: str, width: int
    ) -> "Series":
        """Split at multiples of `width`; suits an integer order column that is unique per key."""
        return cls.by_block(rows, keys, [order], F.expr(f"{order} DIV {width}"))

    @classmethod
    def balanced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Split into blocks of `ROWS_PER_BLOCK` regardless of skew, at the cost of one more shuffle.

        Range boundaries come from a sample, so the blocks are checkpointed to
        keep them consistent for all downstream uses.
        """
        sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        block_id = F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_BLOCK}")
        return cls(materialize(sorted_df.withColumn(BLOCK, block_id)), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation, such as a filter, that keeps the key, order and block columns."""
        return replace(self, blocked=func(self.blocked))

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def with_neighbours(self, **specs: tuple[str, int]) -> "Series":
        """Add lag and lead columns: `name=(column, -1)` reads the previous row, `1` the next.

        Only the rows near a block boundary are shuffled a second time.
        """
        max_lag = max(0, *(-offset for _, offset in specs.values()))
        max_lead = max(0, *(offset for _, offset in specs.values()))

        def build_offset_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.lag(column, -offset).over(window)
                for name, (column, offset) in specs.items()
            }

        block_window = self._within_block()

        def is_near_boundary(head: int, tail: int) -> Column:
            return (F.row_number().over(block_window) <= head) | F.lead(
                BLOCK, tail
            ).over(block_window).isNull()

        local_df = self.blocked.withColumns(
            {
                **build_offset_cols(block_window),
                "_looks_across": is_near_boundary(max_lag, max_lead),
                "_in_seam": is_near_boundary(max_lag + max_lead, max_lag + max_lead),
            }
        )
        boundary_df = (
            local_df.where("_in_seam")
            .withColumns(
                build_offset_cols(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
            .where("_looks_across")
        )
        combined_df = local_df.where("NOT _looks_across").unionByName(boundary_df)
        return replace(self, blocked=combined_df.drop("_looks_across", "_in_seam"))

    def with_running(
        self, inclusive: bool = True, **specs: tuple[MergeableAggregate, Column]
    ) -> "Series":
        """Add running aggregates, `name=(F.sum, value)`, including the current row if `inclusive`.

        Each block gets one extra first row that carries the aggregate of all
        preceding blocks.
        """

        def build_running_cols(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in specs.items()
            }

        values_df = self.blocked.withColumns(
            {name: value for name, (_, value) in specs.items()}
        )
        values_df = values_df.repartition(*self.keys, BLOCK)
        # With the same columns on both branches, the input is computed and shuffled only once.
        passthrough_cols = (
            F.first(name).alias(name)
            for name in values_df.drop(*self.keys, BLOCK, *specs).columns
        )
        carry_df = (
            values_df.groupBy(*self.keys, BLOCK)
            .agg(
                *(agg_func(name).alias(name) for name, (agg_func, _) in specs.items()),
                *passthrough_cols,
            )
            .withColumns(
                build_running_cols(Window.partitionBy(*self.keys).orderBy(BLOCK), -1)
            )
            .withColumn("_is_row", F.lit(False))
            .repartition(*self.keys, BLOCK)
        )
        carry_first_window = Window.partitionBy(*self.keys, BLOCK).orderBy(
            "_is_row", *self.order
        )
        running_df = (
            values_df.withColumn("_is_row", F.lit(True))
            .unionByName(carry_df, allowMissingColumns=True)
            .withColumns(build_running_cols(carry_first_window, 0 if inclusive else -1))
        )
        return replace(self, blocked=running_df.where("_is_row").drop("_is_row"))

    def runs(
        self,
        same: Sequence[str],
        totals: Mapping[str, MergeableAggregate] | None = None,
        max_gap: int | None = None,
        keep: str = "true",
    ) -> "Series":
        """Collapse each maximal run of consecutive rows with equal `same` columns to one row.

        A run has its keys, the `same` and `totals` columns, `run_length`, and
        the first and last value of the leading order column as `run_start`
        and `run_end`. If `max_gap` is set, a larger gap in that column ends a run.
        Only the runs that satisfy the SQL predicate `keep` are returned.
        """
        agg_funcs = {
            "run_start": F.min,
            "run_end": F.max,
            "run_length": F.sum,
            **(totals or {}),
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

        def build_run_id(window: WindowSpec, can_continue: Column) -> Column:
            continues_run = can_continue & F.lag(F.struct(*same)).over(
                window
            ).eqNullSafe(F.struct(*same))
            if max_gap is not None:
                continues_run &= (
                    F.try_subtract("run_start", F.lag("run_end").over(window))
                    <= max_gap
                )
            new_run_flag = F.when(continues_run, 0).otherwise(1)
            return F.sum(new_run_flag).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        block_window = self._within_block()
        order_col = F.col(self.order[0])
        is_boundary = (
            F.lag(BLOCK).over(block_window).isNull()
            | F.lead(BLOCK).over(block_window).isNull()
        )
        partial_runs_df = (
            self.blocked.withColumns(
                {"run_start": order_col, "run_end": order_col, "run_length": F.lit(1)}
            )
            .withColumns(
                {
                    "_piece": build_run_id(block_window, F.lit(True)),
                    "_at_end": is_boundary,
                }
            )
            .groupBy(*self.keys, BLOCK, "_piece", *same)
            .agg(*agg_exprs, F.max("_at_end").alias("_at_end"))
        )

        # Merge partial runs at block boundaries per key; interior runs are already complete.
        merge_window = Window.partitionBy(*self.keys, "_scope").orderBy(BLOCK, "_piece")
        runs_df = (
            partial_runs_df.where(f"_at_end OR ({keep})")
            .withColumn("_scope", F.expr(f"IF(_at_end, NULL, {BLOCK})"))
            .withColumn(
                "_run",
                build_run_id(
                    merge_window, F.lag(BLOCK).over(merge_window) != F.col(BLOCK)
                ),
            )
            .groupBy(*self.keys, "_scope", "_run", *same)
            .agg(*agg_exprs, F.min(F.struct(BLOCK, "_piece")).alias("_first"))
            .select(*self.keys, "_first.*", *same, *agg_funcs)
        )
        return Series(runs_df.where(keep), self.keys, [BLOCK, "_piece"])
