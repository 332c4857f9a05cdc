"""Top-N selection, per key and overall.

Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle, so each map
task sends at most ``n`` rows per key. A hot key with a third of all rows costs no more than others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``place``. Null keys form their own group."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("place", rank).filter(F.col("place") <= n)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. List the highest-cardinality key first, as it supplies the sort prefix."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def top_n(rows: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows using a heap per task, with the rank (``place``) as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], id_col: str, n: int
) -> DataFrame:
    """Deterministically sample up to ``n`` rows per stratum by taking the lowest hashes of ``id_col``."""
    hashed = rows.withColumn("_draw", F.xxhash64(id_col))
    return top_n_per_key(hashed, strata, ["_draw", id_col], n).drop("place", "_draw")
