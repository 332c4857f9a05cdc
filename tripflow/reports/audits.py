"""Batch pipeline audits: source file profiling, cleaning reconciliation and gold coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.csv_text import infer_field_type
from tripflow.functions.geo import distance_m, is_valid_position
from tripflow.operators.joins import join_lookup
from tripflow.operators.ranking import first_per_key
from tripflow.plans.dimensions import (
    reduce_variants_to_states,
    aggregate_station_variants,
)
from tripflow.plans.silver import clean_trips, has_positive_duration, region_from_path
from tripflow.schemas import TRIP
from tripflow.sources.csv_files import CsvFiles
from tripflow.workspace import materialize

_ALWAYS_TEXT_COLUMNS = ("start_station_id", "end_station_id")


def inspect_csv_schemas(files: CsvFiles) -> DataFrame:
    """Infer each file's column types and compare its columns with the trip schema."""
    accepted_fields = "posexplode(if(reason is null, fields, null)) as (index, text)"
    type_counts = (
        files.split()
        .selectExpr("location", "source_file", "is_header", accepted_fields)
        .filter("text != ''")
        .groupBy(
            "location",
            "source_file",
            "is_header",
            "index",
            infer_field_type(F.col("text")).alias("kind"),
        )
        .agg(F.expr("count(*) - int(is_header) as count"))
        .filter("count > 0")
    )
    common_type = "if(min(kind) = max(kind), min(kind), if(every(kind in ('bigint', 'double')), 'double', null))"
    column_stats = type_counts.groupBy(
        "source_file", (F.col("index") + 1).alias("column_position")
    ).agg(F.expr(common_type).alias("kind"), F.sum("count").alias("filled_count"))

    name = F.col("column_name")
    position = F.col("column_position")
    header = F.coalesce("header", F.array().cast("array<string>"))
    file_columns = (
        files.headers.select("source_file", header.alias("header"))
        .distinct()
        .withColumn(
            "column_name", F.explode(F.array_union("header", F.lit(TRIP.names)))
        )
        .withColumn(
            "column_position", F.expr("nullif(array_position(header, column_name), 0)")
        )
    )
    status = (
        F.when(position.isNull(), "missing")
        .when(name.isin(TRIP.names), "expected")
        .otherwise("extra")
    )
    column_type = F.coalesce(
        F.when(~name.isin(*_ALWAYS_TEXT_COLUMNS), F.col("kind")), F.lit("string")
    )
    return file_columns.join(
        column_stats, ["source_file", "column_position"], "left"
    ).select(
        F.col("source_file").alias("file_path"),
        name,
        status.alias("status"),
        position,
        F.when(position.isNotNull(), column_type).alias("column_type"),
        F.coalesce("filled_count", F.lit(0)).alias("filled_count"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, per region.

    Columns are unpivoted into rows with one value column per data type. This shuffles far less data than
    the full-width row copies that multiple ``count_distinct`` calls in one aggregation would produce.
    """
    dtypes = [dtype for _, dtype in bronze.dtypes]
    value_cols = {
        dtype: f"slot_{index}" for index, dtype in enumerate(dict.fromkeys(dtypes))
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    (
                        f"`{name}`"
                        if value_type == dtype
                        else f"cast(null as {value_type})"
                    )
                    for value_type in value_cols
                ),
            ]
        )
        for index, (name, dtype) in enumerate(bronze.dtypes)
    )
    is_null = " and ".join(f"{value_col} is null" for value_col in value_cols.values())
    return (
        bronze.select(
            region_from_path(F.col("source_file")).alias("region"),
            F.expr(
                f"stack({len(dtypes)}, {stack_args}) as (index, {', '.join(value_cols.values())})"
            ),
        )
        .groupBy("region", "index", *value_cols.values())
        .count()
        .groupBy("region", "index")
        .agg(
            F.lit(bronze.columns)[F.col("index")].alias("column_name"),
            F.expr("index + 1L").alias("column_position"),
            F.lit(dtypes)[F.col("index")].alias("column_type"),
            F.sum("count").alias("row_count"),
            F.expr(f"sum(if({is_null}, count, 0))").alias("null_count"),
            F.expr(f"count_if(not ({is_null}))").alias("distinct_count"),
        )
        .drop("index")
    )


def cleaning_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count the rows retained and the rows dropped for each reason, per source file."""
    file_keys = ["source_month", "source_file"]
    bronze_counts = bronze.groupBy(*file_keys).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(has_positive_duration().isNull()).alias("missing_time"),
        F.count_if(~has_positive_duration()).alias("bad_duration"),
    )
    silver_counts = (
        clean_trips(bronze, file_keys)
        .groupBy(*file_keys)
        .agg(F.count("*").alias("silver_rows"))
    )
    return (
        bronze_counts.join(silver_counts, file_keys, "left")
        .fillna(0, "silver_rows")
        .withColumn(
            "duplicate_rows",
            F.expr("bronze_rows - missing_time - bad_duration - silver_rows"),
        )
        .select(*bronze_counts.columns, "duplicate_rows", "silver_rows")
    )


def misfiled_regions(bronze: DataFrame) -> DataFrame:
    """Count the trips in each file that start at stations in the other region.

    A trip's region is derived from its file name, so a misnamed file silently misclassifies a whole delivery.
    A station's home region is the one whose files contain most of its departures.
    """
    file_keys = ("source_month", "source_file", "region")
    departures = (
        bronze.withColumn("region", region_from_path(F.col("source_file")))
        .groupBy(*file_keys, "start_station_id")
        .count()
    )
    region_counts = departures.groupBy(
        "start_station_id", F.col("region").alias("home")
    ).agg(F.sum("count").alias("trips"))
    home_regions = first_per_key(
        region_counts, ["start_station_id"], [F.desc("trips"), "home"]
    )
    return (
        departures.join(home_regions, "start_station_id")
        .groupBy(*file_keys)
        .agg(
            F.sum("count").alias("station_trips"),
            F.expr("sum(if(home = region, 0, count))").alias("foreign_trips"),
        )
        .withColumn("is_misfiled", F.expr("2 * foreign_trips > station_trips"))
    )


def silver_coverage(silver: DataFrame) -> DataFrame:
    """Count trips per region and trip month, including how many came from a later or earlier source month."""
    return (
        silver.groupBy("region", "trip_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(source_month > trip_month)").alias("delivered_later"),
            F.expr("count_if(source_month < trip_month)").alias("delivered_earlier"),
        )
        .orderBy("trip_month", "region")
    )


def gold_coverage(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile trip counts between silver and the fact table, per region and month."""
    group_keys = ["region", "trip_month"]
    silver_counts = silver.groupBy(*group_keys).agg(F.count("*").alias("silver_count"))
    fact_counts = fact.groupBy(*group_keys).agg(F.count("*").alias("trip_count"))
    return (
        silver_counts.join(fact_counts, group_keys, "left")
        .fillna(0, "trip_count")
        .selectExpr("region", "trip_month as year_month", "trip_count", "silver_count")
        .withColumn("missing_count", F.expr("silver_count - trip_count"))
        .orderBy("year_month", "region")
    )


def position_jitter(silver: DataFrame) -> DataFrame:
    """Measure how far trip coordinates deviate from each station's latest known position."""
    variants = materialize(aggregate_station_variants(silver), "variants")
    by_position = variants.filter(is_valid_position()).groupBy(
        "station_id", "lat", "lng"
    )
    stations = reduce_variants_to_states(variants).filter(is_valid_position())
    latest_positions = stations.selectExpr(
        "station_id", "lat as home_lat", "lng as home_lng"
    )
    deviation_m = distance_m("lat", "lng", "home_lat", "home_lng")
    return (
        join_lookup(
            by_position.agg(F.sum("sightings").alias("count")),
            latest_positions,
            "station_id",
        )
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("sightings"),
            F.count("*").alias("distinct_positions"),
            (F.sum(deviation_m * F.col("count")) / F.sum("count")).alias(
                "mean_distance_m"
            ),
            F.max(deviation_m).alias("max_distance_m"),
        )
    )
