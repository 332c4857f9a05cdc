"""Read CSV files with differing headers, resolving columns by name.

Spark's CSV reader applies a declared schema by position, and one scan per header would make the query plan
grow with the number of layouts. Instead, all files are read in a single splittable text scan,
and each line is joined to its file's header.
"""

import io
import re
import shutil
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.filesystem import CHUNK_BYTES, Files, Location, escape_glob
from tripflow.functions.csv_text import split_fields, cast_field
from tripflow.operators.joins import with_join_hint, estimate_memory_size
from tripflow.operators.projection import (
    map_files,
    repartition_across_cores,
    with_column_once,
)
from tripflow.operators.ranking import first_per_key
from tripflow.schemas import TEXT, struct
from tripflow.sinks.files import write_csv_parts
from tripflow.workspace import (
    create_empty_df,
    materialize,
    materialize_measured,
    new_scratch_path,
)

# Spark skips files and folders that begin with '_' or '.', and can't open names with a colon.
# Such files are scanned from a copy.
_UNSCANNABLE_PATH_PATTERN = re.compile(r"(?:^|/)[_.]|:")
_SCHEME_AND_HOST = r"^[^/:]+:(?://[^/]*)?"
_LINE_DETAIL_COLUMNS = ("line", "fields", "positions")


@dataclass(frozen=True)
class ParsedCsv:
    """The ``accepted`` data lines as typed rows, and each distinct ``rejected`` line with its reason."""

    accepted: DataFrame
    accepted_count: int
    rejected: DataFrame
    months: list[str]


@dataclass(frozen=True)
class CsvFiles:
    """Scanned CSV files. ``headers`` has one row per file, with its ``source_file`` and ``source_month``."""

    headers: DataFrame
    lines: DataFrame
    header_count: int
    header_bytes: int
    months: list[str]

    def split(self, **header_exprs: Column) -> DataFrame:
        """Return each line with its ``fields``, any rejection ``reason``, and columns derived from its ``header``.

        The scan has no line numbers, so ``is_header`` flags a file's first line and any duplicates of it.
        """
        layouts = self.headers.withColumns(
            {"width": F.array_size("header"), **header_exprs}
        ).drop("header")
        lines = self.lines.join(
            with_join_hint(layouts, self.header_bytes), "location", "left"
        )
        header_line_expr = "coalesce(header_line, raise_error(location || ' was not there when the headers were read'))"
        reason_expr = "if(array_size(fields) = width, null, nvl2(fields, 'field_count', 'broken_quoting'))"
        return with_column_once(
            lines, "fields", split_fields(F.col("line"))
        ).withColumns(
            {
                "reason": F.expr(reason_expr),
                "is_header": F.expr(f"line = {header_line_expr}"),
            }
        )

    def parse(self, schema: StructType) -> ParsedCsv:
        """Map fields to ``schema`` by name. Missing columns are null.

        One scan counts the lines and materializes the few rejected and header lines. Accepted rows are read
        directly from the files without a copy. Repeats of a header after a file's first line count as data.
        """
        source_columns = ("source_file", "source_month")
        positions = F.transform(
            F.lit(schema.names),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        typed_columns = [
            cast_field(
                F.expr(f"get(fields, positions[{index}])"), field.dataType
            ).alias(field.name)
            for index, field in enumerate(schema)
        ]
        lines = self.split(positions=positions)
        detail_columns = (
            F.expr(f"if(reason is null and not is_header, null, {name}) as {name}")
            for name in _LINE_DETAIL_COLUMNS
        )
        line_counts = lines.groupBy(
            "location", *source_columns, "reason", *detail_columns
        ).count()
        line_counts, metrics = materialize_measured(
            line_counts, "lines", readable=F.expr("sum(nvl2(reason, 0, count))")
        )

        rejected_or_headers = line_counts.filter("line is not null")
        repeated_headers = rejected_or_headers.filter(
            "reason is null and count > 1"
        ).withColumn("count", F.expr("explode(sequence(2, count))"))
        data_lines = lines.filter("reason is null and not is_header")
        rejected = rejected_or_headers.filter("reason is not null").groupBy(
            *source_columns, "reason", "line"
        )
        return ParsedCsv(
            accepted=data_lines.select(*typed_columns, *source_columns).union(
                repeated_headers.select(*typed_columns, *source_columns)
            ),
            accepted_count=(metrics["readable"] or 0) - self.header_count,
            rejected=rejected.agg(F.sum("count").alias("line_count")),
            months=self.months,
        )


def scan_csv_files(
    spark: SparkSession,
    folder: str,
    add_source_columns: Callable[[DataFrame], DataFrame],
    suffix: str = ".csv",
) -> CsvFiles:
    """Scan the files under a folder as UTF-8 with LF or CRLF line endings, skipping empty lines.

    ``add_source_columns`` adds ``source_file`` and ``source_month`` to a DataFrame of each file's ``relative_path``.
    """
    files = Files.of(spark)
    root = Location(spark, folder).qualified()
    names = [name for name in files.names_under(root) if name.endswith(suffix)]
    scratch_folder = new_scratch_path(spark, "renamed")
    locations = [
        (
            f"{scratch_folder}/{index}{suffix}"
            if _UNSCANNABLE_PATH_PATTERN.search(name)
            else f"{root}/{name}"
        )
        for index, name in enumerate(names)
    ]
    listing = pa.table(
        [names, locations],
        pa.schema({"relative_path": pa.string(), "location": pa.string()}),
    )
    listing_df = repartition_across_cores(spark.createDataFrame(listing), "location")
    folders = [] if all(map(_UNSCANNABLE_PATH_PATTERN.search, names)) else [root]
    if any(map(_UNSCANNABLE_PATH_PATTERN.search, names)):
        to_copy = listing_df.filter(F.col("location").startswith(scratch_folder))
        materialize(
            map_files(
                to_copy, partial(_copy_to_location, files, root), listing_df.schema
            ),
            "copied",
        )
        folders.append(scratch_folder)
    headers = map_files(
        listing_df,
        partial(_read_headers, files),
        struct(listing_df.schema, header_line=TEXT),
    )
    scans = (_lines(spark, path, suffix) for path in folders)
    lines = reduce(
        DataFrame.union, scans, create_empty_df(spark, struct(location=TEXT, line=TEXT))
    )
    return _build_csv_files(add_source_columns(headers), lines)


def csv_files_from_table(lines: DataFrame) -> CsvFiles:
    """Build ``CsvFiles`` directly from a table of ``schemas.CSV_LINE`` rows."""
    lines = lines.filter("line_text != ''").withColumnsRenamed(
        {"file_path": "location", "line_text": "line"}
    )
    first_lines = first_per_key(lines, ["location"], ["line_no"])
    headers = first_lines.selectExpr(
        "location", "location as source_file", "source_month", "line as header_line"
    )
    return _build_csv_files(headers, lines.select("location", "line"))


def restore_csv_files(lines: DataFrame, folder: str) -> CsvFiles:
    """Write a table of ``schemas.CSV_LINE`` rows back to files and scan them, keeping their original ``source_file``."""
    lines = lines.withColumn("file", F.md5("file_path"))
    write_csv_parts(lines, folder)
    sources = lines.selectExpr("file_path as source_file", "source_month").distinct()

    def add_source_columns(listing_df: DataFrame) -> DataFrame:
        return listing_df.join(
            sources,
            F.regexp_extract("relative_path", r"^file=(\w+)/", 1)
            == F.md5("source_file"),
        )

    return scan_csv_files(lines.sparkSession, folder, add_source_columns, suffix=".txt")


def _build_csv_files(headers: DataFrame, lines: DataFrame) -> CsvFiles:
    header = split_fields(F.col("header_line")).alias("header")
    headers = headers.select(
        "location", "source_file", "source_month", "header_line", header
    )
    months = F.collect_set("source_month")
    headers, metrics = materialize_measured(
        headers,
        "headers",
        header_count=F.count("header"),
        header_bytes=estimate_memory_size(headers),
        months=months,
    )
    return CsvFiles(headers, lines, **metrics)


def _lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read non-empty lines. The path filter prunes the listing, so relative paths with a colon are never opened."""
    reader = spark.read.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    lines = reader.schema(struct(line=TEXT)).text(escape_glob(folder))
    url = "_metadata.file_path"
    colon_count = F.regexp_count(
        F.regexp_replace(url, _SCHEME_AND_HOST, ""), F.lit(":")
    )
    lines = lines.filter(colon_count <= re.sub(_SCHEME_AND_HOST, "", folder).count(":"))
    return lines.filter(r"line not in ('', '\r')").selectExpr(
        f"coalesce(if(contains({url}, '%'), url_decode(replace({url}, '+', '%2B')), null), {url}) as location",
        r"if(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line) as line",
    )


def _copy_to_location(files: Files, root: str, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        with files.open(f"{root}/{row['relative_path']}") as source, files.create(
            row["location"]
        ) as destination:
            shutil.copyfileobj(source, destination, CHUNK_BYTES)
        yield row


def _read_headers(files: Files, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        with io.TextIOWrapper(
            files.open(row["location"]), "utf-8-sig", "replace", newline="\n"
        ) as stream:
            lines = (line.removesuffix("\n").removesuffix("\r") for line in stream)
            yield row | {"header_line": next(filter(None, lines), None)}
