"""Readiness check for a monthly run: verify that both regions' archives are present and readable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import year_month
from tripflow.lake import Lake
from tripflow.plans.bronze import UNREADABLE_ARCHIVES, trip_file_path
from tripflow.plans.months import checked_month
from tripflow.plans.silver import REGIONS
from tripflow.sources.archives import extract_members


def check_deliveries(
    lake: Lake, archives: DataFrame, month: str | None = None
) -> DataFrame:
    """Count archives and trip files per region for ``month``, or for every month in the archives' range.

    A month is ready if each region has a readable archive and there is at least one trip file. An
    archive's region is ``jc`` if its file name starts with ``JC-``. Every trip file is decompressed,
    but none is written to bronze. Unreadable archives are quarantined.
    """
    if month:
        archives = archives.filter(F.col("source_month") == checked_month(month))
        months = lake.spark.range(1).select(F.lit(month).alias("source_month"))
    else:
        months = _build_month_range(archives)
    members = extract_members(archives, trip_file_path())
    archive_stats = members.groupBy("archive_path").agg(
        F.min("error").alias("error"), F.count("*").alias("files")
    )
    lake.quarantine.upsert(
        UNREADABLE_ARCHIVES, archive_stats.filter("error is not null")
    )

    region = F.when(
        F.substring_index("archive_path", "/", -1).startswith("JC-"), "jc"
    ).otherwise("nyc")
    counts = (
        archives.join(archive_stats, "archive_path", "left")
        .groupBy("source_month", region.alias("region"))
        .agg(
            F.count("*").alias("archive_count"),
            F.count("error").alias("unreadable_archives"),
            F.expr("sum(if(error is null, files, 0)) as csv_files"),
        )
    )
    expected = months.withColumn("region", F.explode(F.lit(list(REGIONS))))
    month_window = Window.partitionBy("source_month")
    is_ready = F.expr("every(archive_count > unreadable_archives)").over(
        month_window
    ) & (F.sum("csv_files").over(month_window) > 0)
    return (
        expected.join(counts, ["source_month", "region"], "left")
        .fillna(0)
        .withColumn("month_ready", is_ready)
    )


def describe_missing_deliveries(readiness: DataFrame) -> list[str]:
    """Return messages explaining why months in a ``check_deliveries`` result are not ready."""
    not_ready = sorted(readiness.filter("not month_ready").collect())
    missing_regions = [
        row for row in not_ready if row.archive_count == row.unreadable_archives
    ]
    empty_months = {row.source_month for row in not_ready} - {
        row.source_month for row in missing_regions
    }
    return [
        *(
            f"{row.source_month} has no readable {row.region} archive"
            for row in missing_regions
        ),
        *(f"{month} has no trip file" for month in sorted(empty_months)),
    ]


def _build_month_range(archives: DataFrame) -> DataFrame:
    first_day = F.expr(
        "make_date(int(left(source_month, 4)), int(right(source_month, 2)), 1)"
    )
    month_starts = archives.agg(
        F.sequence(
            F.min(first_day), F.max(first_day), F.expr("interval 1 month")
        ).alias("days")
    )
    return month_starts.select(F.explode("days").alias("day")).select(
        year_month(F.col("day")).alias("source_month")
    )
