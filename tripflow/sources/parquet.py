"""Batch and streaming Parquet readers with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.filesystem import Location, escape_glob
from tripflow.session import create_stream_reader

# Spark's minimum file split size under the default configuration.
_SMALLEST_SPLIT_BYTES = 4 << 20


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or a partitioned folder. Partition columns keep their declared type and position."""
    return (
        spark.read.schema(schema).parquet(escape_glob(path)).selectExpr(*schema.names)
    )


def underutilizes_cores(df: DataFrame, path: str) -> bool:
    """Return whether the files at ``path`` are so few and small that their splits occupy at most half the cores."""
    half_cores = df.sparkSession.sparkContext.defaultParallelism // 2
    return (
        len(df.inputFiles()) <= half_cores
        and Location(df.sparkSession, path).size() <= half_cores * _SMALLEST_SPLIT_BYTES
    )


def describe_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Return the merged schema of all files under a path as ``column_name`` and ``column_type`` rows."""
    df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        escape_glob(path)
    )
    return spark.createDataFrame(df.dtypes, "column_name string, column_type string")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a file, or the files in a folder as they arrive, at most ``max_files`` per micro-batch."""
    parent, _, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file source requires a folder unless the path is a glob; braces turn any name into a glob.
    return stream_pattern(spark, f"{parent or '.'}/{{{name}}}", schema, max_files)


def stream_pattern(
    spark: SparkSession, pattern: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the files and folders that match a glob pattern."""
    reader = create_stream_reader(spark).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(pattern)
