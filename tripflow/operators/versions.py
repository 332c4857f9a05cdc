"""Build, extend and look up versions of type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_unchanged(
    observations: DataFrame, keys: Sequence[Column | str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Drop observations whose ``tracked_cols`` match the key's previous row, using null-safe equality."""
    current = F.struct(*tracked_cols)
    previous = F.lag(current).over(Window.partitionBy(*keys).orderBy("valid_from"))
    flagged = observations.withColumn("_same", previous.eqNullSafe(current))
    return flagged.filter(~F.col("_same")).drop("_same")


def build_scd2_versions(
    observations: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered SCD2 versions from observations that are unique by key and ``valid_from``.

    Reverting to an earlier state creates a new version. ``valid_to`` is exclusive, and null for the
    current version. All of a key's observations are shuffled to one task, so callers first reduce
    them to one per day or apply ``drop_unchanged`` within time buckets.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    return drop_unchanged(observations, [key], tracked_cols).select(
        key,
        F.row_number().over(key_window).cast("long").alias("version_no"),
        *tracked_cols,
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
    )


def extend_scd2_versions(
    history: DataFrame, observations: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return all versions, given those that started before a cutoff and every observation from then on."""
    columns = [key, *tracked_cols, "valid_from"]
    changes = drop_unchanged(
        observations.select(columns),
        [key, F.trunc("valid_from", "month")],
        tracked_cols,
    )
    return build_scd2_versions(
        history.select(columns).unionByName(changes), key, tracked_cols
    )


def get_effective_versions(
    observations: DataFrame, key: str, tracked_cols: Sequence[str], is_valid: Column
) -> DataFrame:
    """Return the ``version_no`` and ``tracked_cols`` in effect at each observation's ``valid_from``, if any.

    Versions match those that ``build_scd2_versions`` builds from the observations satisfying ``is_valid``.
    Facts then need only an equi-join on key and day, whereas a range join would pair each fact with
    all versions of its key.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    is_new_version = ~F.col("_held").eqNullSafe(F.lag("_held").over(key_window))
    return (
        observations.withColumn(
            "_held",
            F.last(F.when(is_valid, F.struct(*tracked_cols)), ignorenulls=True).over(
                key_window
            ),
        )
        .withColumn("version_no", F.sum(is_new_version.cast("long")).over(key_window))
        .filter("version_no > 0")
        .select(key, "valid_from", "version_no", "_held.*")
    )
