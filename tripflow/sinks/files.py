"""File writers for partitioned Parquet, single-file Parquet, CSV and binary output."""

import posixpath
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import Files, Location, OwnFolder
from tripflow.operators.projection import map_files
from tripflow.schemas import TEXT, struct
from tripflow.workspace import materialize

LINES_PER_PART = 500_000


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance for evenly sized files by coalescing small partitions and splitting large ones.

    Splitting requires adaptive query execution, which is disabled in stateful micro-batches. Without
    it ``df`` is returned unchanged, since the hint would send each partition through a single task.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *partition_by) if aqe_enabled else df


def replace_partitions(
    df: DataFrame, output_dir: str, partition_by: Sequence[str]
) -> None:
    """Write Parquet with dynamic partition overwrite, replacing only the partitions present in ``df``."""
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(output_dir)


def write_single_parquet(sample: DataFrame, path: str) -> None:
    """Write a sample of bounded size as one Parquet file, atomically replacing any existing file."""
    spark = sample.sparkSession
    target = Location(spark, path).qualified()
    staging_dir = OwnFolder(spark, posixpath.dirname(target), "_draft")
    try:
        sample.repartition(1).write.mode("append").parquet(staging_dir.path)
        (part_file,) = (
            name for name in staging_dir.children() if name.endswith(".parquet")
        )
        Files.of(spark).move(f"{staging_dir.path}/{part_file}", target)
    finally:
        staging_dir.remove()


def write_binary_files(df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``content`` to its ``relative_path`` and return the other columns plus ``location``."""
    spark = df.sparkSession
    fs = Files.of(spark)
    root = Location(spark, output_dir).qualified()

    def write_blobs(blobs: Iterator[dict]) -> Iterator[dict]:
        for blob in blobs:
            if ".." in blob["relative_path"].split("/"):
                raise ValueError(f"{blob['relative_path']!r} leads out of {root}")
            location = f"{root}/{blob['relative_path']}"
            with fs.create(location) as output_file:
                output_file.write(blob.pop("content"))
            yield blob | {"location": location}

    schema = struct(df.drop("content", "relative_path").schema, location=TEXT)
    return materialize(map_files(df, write_blobs, schema), "written")


def write_csv_parts(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``lines`` (``file``, ``line_no``, ``line_text``) as CSV files under ``file=<file>/``.

    A large file is split into parts that each repeat its header, so no single task writes all of it.
    """
    parts = lines.select(
        "file",
        F.floor(F.col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    header = F.min("first").over(Window.partitionBy("file"))
    repeated_headers = (
        parts.filter("line_text != ''")
        .groupBy("file", "part")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first"))
        .withColumn("header", header)
        .filter("header.line_no < first.line_no")
        .select("file", "part", "header.*")
    )
    output_lines = parts.unionByName(repeated_headers).repartition("file", "part")
    output_lines = output_lines.sortWithinPartitions("file", "part", "line_no").drop(
        "line_no"
    )
    output_lines.write.partitionBy("file", "part").text(output_dir)
