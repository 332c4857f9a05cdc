"""An as-of join with a tolerance, implemented as a single equi-join on key and time bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import join_lookup

_BUCKETS_PER_BLOCK = 48


def asof_join(
    rows: DataFrame,
    asked_at: str,
    candidates: DataFrame,
    known_at: str,
    key: str,
    tolerance_seconds: int,
    match: Column,
) -> DataFrame:
    """Add ``match`` from a candidate with the same key up to ``tolerance_seconds`` earlier; drop unmatched rows.

    ``match`` is a struct over the candidate's columns, and the minimum is selected. Both bounds of the
    tolerance are inclusive. Candidates are deduplicated by key and timestamp, then collected into buckets
    as wide as the tolerance; with five-minute data and a 30-minute tolerance, a bucket holds 12. Each row
    joins to a single bucket, so there is no fan-out, and hot buckets are salted.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    candidate_bucket = F.floor(F.col("at") / tolerance_micros)
    buckets = (
        candidates.groupBy(key, F.unix_micros(known_at).alias("at"))
        .agg(F.min(match).alias("match"))
        .withColumn(
            "_bucket", F.explode(F.array(candidate_bucket, candidate_bucket + 1))
        )
        # Adjacent buckets share candidates, so they compress well in the same shuffle partition.
        .withColumn("_block", F.floor(F.col("_bucket") / _BUCKETS_PER_BLOCK))
        .repartition(key, "_block")
        .groupBy(key, "_block", "_bucket")
        .agg(F.collect_list(F.struct("match", "at")).alias("_offers"))
        .drop("_block")
    )
    row_micros = F.unix_micros(asked_at)
    in_range = F.filter(
        "_offers",
        lambda candidate: candidate["at"].between(
            row_micros - tolerance_micros, row_micros
        ),
    )
    return (
        join_lookup(
            rows.withColumn("_bucket", F.floor(row_micros / tolerance_micros)),
            buckets,
            key,
            "_bucket",
        )
        .select(*rows.columns, F.array_min(in_range)["match"].alias("match"))
        .filter(F.col("match").isNotNull())
    )
