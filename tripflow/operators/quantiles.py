"""Exact medians computed from value counts, so that no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median_per_key(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row count (``size``) and the ``median`` of a discrete, non-null column for each key.

    For an even number of values, the median is the mean of the middle two.
    """
    window = Window.partitionBy(*keys)
    counts = (
        rows.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy(value_col)),
                "size": F.sum("count").over(window),
            }
        )
    )
    lower = F.min(F.when(F.expr("2 * reached >= size"), F.col(value_col)))
    upper = F.min(F.when(F.expr("2 * reached > size"), F.col(value_col)))
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("size"), ((lower + upper) / 2).alias("median")
    )
