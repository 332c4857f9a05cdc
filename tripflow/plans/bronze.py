"""Bronze layer: raw trip files, stored unchanged under ``trips/YYYY/MM/``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans.months import MONTH_PATTERN, checked_month
from tripflow.schemas import LONG, TEXT, struct
from tripflow.sinks.files import write_binary_files
from tripflow.sinks.store import Table
from tripflow.sources.archives import find_archives, extract_archives
from tripflow.sources.csv_files import CsvFiles, ParsedCsv, scan_csv_files

UNREADABLE_ARCHIVES = Table(
    "unreadable_archives", struct(archive_path=TEXT, error=TEXT), keys=("archive_path",)
)
REJECTED_LINES = Table(
    "rejected_lines",
    struct(
        source_month=TEXT, source_file=TEXT, reason=TEXT, line=TEXT, line_count=LONG
    ),
    keys=("source_file", "line"),
    partition="source_month",
)


def save_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write ``schemas.ARCHIVE`` rows to files and return them with a ``location`` in place of their bytes."""
    contents = archives.selectExpr(
        "*", "archive_path as relative_path"
    ).withColumnRenamed("zip_bytes", "content")
    return write_binary_files(contents, folder)


def list_downloaded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the zip files under a folder, using the first ``YYYYMM`` in each file name as ``source_month``."""
    file_name = F.substring_index("archive_path", "/", -1)
    month = F.regexp_substr(file_name, F.lit(rf"(?<![0-9]){MONTH_PATTERN}(?![0-9])"))
    return find_archives(spark, folder).withColumn("source_month", month)


def quarantine_undated(lake: Lake, archives: DataFrame) -> DataFrame:
    """Quarantine and return archives without a ``source_month``, since no monthly run will load them."""
    undated = archives.filter("source_month is null").selectExpr(
        "archive_path", "'its name gives no month' as error"
    )
    lake.quarantine.upsert(UNREADABLE_ARCHIVES, undated)
    return undated


def trip_file_path() -> Column:
    """Return the bronze path for an archive member, or null if it is not a trip file."""
    is_trip_file = F.col("member_name").endswith(".csv") & ~F.col(
        "member_name"
    ).contains("__MACOSX")
    year = F.substring("source_month", 1, 4)
    month = F.substring("source_month", 5, 2)
    file_name = F.substring_index("member_name", "/", -1)
    return F.when(
        is_trip_file, F.concat_ws("/", F.lit("trips"), year, month, file_name)
    )


def land_trip_files(lake: Lake, archives: DataFrame) -> DataFrame:
    """Extract the CSV members of ``archives`` (``archive_path``, ``source_month``, ``location``) to bronze.

    File names are preserved because a trip's region is derived from them. Unreadable archives are
    quarantined. Returns one row per landed file with its size and checksum.
    """
    extracted = extract_archives(archives, trip_file_path(), lake.bronze)
    lake.quarantine.upsert(UNREADABLE_ARCHIVES, extracted.unreadable)
    return extracted.files.selectExpr(
        "file_path as bronze_path",
        "archive_path",
        "member_name",
        "byte_count",
        "sha256",
    )


def extract_tree(lake: Lake, raw_folder: str, target_folder: str) -> DataFrame:
    """Extract each zip under ``raw_folder`` into a folder named after it, preserving the directory layout.

    Members whose paths escape that folder (path traversal) are skipped. Returns one row per written file.
    """
    is_safe_file = ~F.col("member_name").rlike(r"\A\z|\A/|/\z|(\A|/)\.\.(/|\z)")
    target_path = F.concat_ws(
        "/", F.regexp_replace("archive_path", r"\.zip\z", ""), "member_name"
    )
    extracted = extract_archives(
        find_archives(lake.spark, raw_folder),
        F.when(is_safe_file, target_path),
        target_folder,
    )
    lake.quarantine.upsert(UNREADABLE_ARCHIVES, extracted.unreadable)
    return extracted.files.select("file_path", "archive_path", "byte_count", "sha256")


def list_landed_files(lake: Lake, month: str) -> CsvFiles:
    """List one month's bronze CSV files, identified by their paths relative to the bronze root."""
    folder = f"trips/{checked_month(month)[:4]}/{month[4:]}"
    lineage_cols = {
        "source_file": F.concat(F.lit(f"{folder}/"), "relative_path"),
        "source_month": F.lit(month),
    }
    return scan_csv_files(
        lake.spark,
        f"{lake.bronze}/{folder}",
        lambda files: files.withColumns(lineage_cols),
    )


def quarantine_rejected_lines(lake: Lake, parsed: ParsedCsv) -> None:
    """Overwrite the quarantined lines for the months that were parsed."""
    lake.quarantine.replace(REJECTED_LINES, parsed.rejected, partitions=parsed.months)
