"""Exact medians per key, without sorting a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A cell spans this many bits of the value, so it holds at most 65,536 different ones.
CELL_BITS = 16


def lower_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key, the `median` of an integer column and the `value_count` it is taken from.

    Of two middle values the lower one is returned. Rows with a null key or
    value are ignored. A coarse histogram finds the cell that holds the middle
    value, and only that cell's distinct values are put in order.
    """
    counts = (
        rows.where(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, value)))
        .groupBy(*keys, value)
        .count()
        .withColumn("_cell", F.shiftright(value, CELL_BITS))
        # The join below adds this filter to one of its sides only; with it, both share one scan.
        .where("_cell IS NOT NULL")
    )
    per_key = Window.partitionBy(*keys)
    middle_cells = (
        counts.groupBy(*keys, "_cell")
        .agg(F.sum("count").alias("_in_cell"))
        .withColumns(
            {
                "value_count": F.sum("_in_cell").over(per_key),
                "_through_cell": F.sum("_in_cell").over(per_key.orderBy("_cell")),
            }
        )
        .withColumn(
            "_rank", F.expr("(value_count + 1) DIV 2 - (_through_cell - _in_cell)")
        )
        .where("_rank BETWEEN 1 AND _in_cell")
    )
    rising = Window.partitionBy(*keys, "_cell").orderBy(value)
    return (
        counts.join(middle_cells, [*keys, "_cell"])
        .withColumn("_through", F.sum("count").over(rising))
        .where("_through - count < _rank AND _rank <= _through")
        .select(*keys, F.col(value).alias("median"), "value_count")
    )
