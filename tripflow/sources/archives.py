"""Distributed extraction of zip archives, parallelized by member.

Only names and checksums pass through Spark. Tasks decompress each member once, into a staging file
that is renamed after the whole archive is validated. An archive can therefore be larger than memory,
and its members can be distributed across many tasks.
"""

import hashlib
import io
import lzma
import struct as binary
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import CHUNK_BYTES, Files, Location, OwnFolder
from tripflow.operators.projection import map_files, repartition_across_cores
from tripflow.operators.ranking import first_per_key
from tripflow.schemas import LONG, TEXT, struct
from tripflow.workspace import materialize

# Exceptions raised by zipfile and its decompressors on corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    binary.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
# Byte limits for a file name on common file systems and for a full path on object stores.
_LONGEST_NAME, _LONGEST_PATH = 255, 1024


class StorageError(Exception):
    """An archive could not be read from storage. Unlike corruption, this fails the task so Spark retries it."""


class _InvalidMemberError(Exception):
    """A member is corrupt, or its target path can't be written."""


class _ArchiveFile(io.BufferedReader):
    """File wrapper that separates storage failures from corruption, as zipfile treats any ``OSError`` as the latter."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(error) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(error) from error


@dataclass(frozen=True)
class ExtractionResult:
    """``files`` has one row per extracted file, and ``unreadable`` has one per skipped archive."""

    files: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class _ExtractionTarget:
    root: str
    drafts: str


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the zip files under a folder as ``archive_path`` (relative) and ``location``."""
    root = Location(spark, folder).qualified()
    names = [
        name for name in Files.of(spark).names_under(root) if name.endswith(".zip")
    ]
    archives = spark.createDataFrame(
        pa.table({"archive_path": pa.array(names, pa.string())})
    )
    return archives.withColumn("location", F.concat(F.lit(f"{root}/"), "archive_path"))


def extract_archives(
    archives: DataFrame, file_path: Column, output_folder: str
) -> ExtractionResult:
    """Extract members of ``archives`` (``archive_path``, ``location``) into ``output_folder``.

    ``file_path`` derives a member's relative target path from its ``member_name`` and the archive's
    columns, or is null to skip it. An archive is skipped entirely unless all its selected members can be
    read and written. Members with the same target path are deduplicated, keeping the last member of the
    archive whose path sorts last.
    """
    spark = archives.sparkSession
    files = Files.of(spark)
    root = Location(spark, output_folder).qualified()
    staging_folder = OwnFolder(spark, root, "_unpacking")
    try:
        members = extract_members(
            archives, file_path, _ExtractionTarget(root, staging_folder.path)
        )
        errors = members.filter(F.col("error").isNotNull()).select(
            "archive_path", "error"
        )
        errors = errors.union(
            _find_path_conflicts(members.join(errors, "archive_path", "left_anti"))
        )
        unreadable = materialize(
            errors.groupBy("archive_path").agg(F.min("error").alias("error")),
            "unreadable",
        )
        valid_members = members.join(unreadable, "archive_path", "left_anti")
        deduplicated = first_per_key(
            valid_members, ["file_path"], [F.desc("archive_path"), F.desc("member_no")]
        )
        moved_files = map_files(
            repartition_across_cores(deduplicated, "file_path"),
            partial(_move_staged_files, files, root),
            deduplicated.schema,
        )
        return ExtractionResult(
            materialize(
                moved_files.drop("location", "member_no", "error", "draft"), "unpacked"
            ),
            unreadable,
        )
    finally:
        staging_folder.remove()


def extract_members(
    archives: DataFrame, file_path: Column, target: _ExtractionTarget | None = None
) -> DataFrame:
    """Return one row per member that has a ``file_path``, with either its size and checksum or an ``error``.

    An archive that can't be opened produces a single error row. Without a ``target``, nothing is written.
    """
    files = Files.of(archives.sparkSession)
    listing_schema = struct(
        archives.schema, member_no=LONG, member_name=TEXT, error=TEXT
    )
    members = map_files(
        repartition_across_cores(archives, "location"),
        partial(_list_members, files),
        listing_schema,
    )
    selected = members.withColumn("file_path", file_path).filter(
        "file_path is not null or error is not null"
    )
    result_schema = struct(selected.schema, byte_count=LONG, sha256=TEXT, draft=TEXT)
    return materialize(
        map_files(
            _repartition_by_member(selected),
            partial(_extract_partition, files, target),
            result_schema,
        ),
        "members",
    )


def _find_path_conflicts(members: DataFrame) -> DataFrame:
    """Find archives that use a path as both file and folder. If two conflict, reject the one that sorts first."""
    path_parts = members.select(
        "archive_path",
        F.expr("filter(split(file_path, '/'), p -> p not in ('', '.')) as parts"),
    )
    file_paths = path_parts.selectExpr("archive_path as filer", "parts as path")
    ancestors_expr = (
        "explode(transform(parts, (p, depth) -> slice(parts, 1, depth))) as path"
    )
    conflicts = (
        path_parts.selectExpr("archive_path", ancestors_expr)
        .distinct()
        .join(file_paths, "path")
    )
    self_conflicts = conflicts.filter("archive_path = filer").selectExpr(
        "filer as other"
    )
    errors = conflicts.selectExpr(
        "least(archive_path, filer) as archive_path",
        "nullif(greatest(archive_path, filer), least(archive_path, filer)) as other",
        "array_join(path, '/') || ' would be both a file and a folder' as error",
    )
    return errors.join(self_conflicts, "other", "left_anti").drop("other")


def _repartition_by_member(members: DataFrame) -> DataFrame:
    return repartition_across_cores(
        members, "location", "member_no"
    ).sortWithinPartitions("location", "member_no")


@contextmanager
def _open_archive(files: Files, location: str) -> Iterator[zipfile.ZipFile]:
    try:
        stream = _ArchiveFile(files.open(location))
    except OSError as error:
        raise StorageError(location) from error
    with stream, zipfile.ZipFile(stream) as archive:
        yield archive


def _list_members(files: Files, archives: Iterator[dict]) -> Iterator[dict]:
    for row in archives:
        try:
            with _open_archive(files, row["location"]) as archive:
                names = archive.namelist()
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield row | {"error": repr(error)}
        else:
            yield from (
                row | {"member_no": index, "member_name": name}
                for index, name in enumerate(names)
            )


def _extract_partition(
    files: Files, target: _ExtractionTarget | None, members: Iterator[dict]
) -> Iterator[dict]:
    for (location, open_error), group in groupby(
        members, itemgetter("location", "error")
    ):
        if open_error:
            yield from group
            continue
        with _open_archive(files, location) as archive:
            for member in group:
                try:
                    yield member | _extract_member(files, target, archive, member)
                except _InvalidMemberError as error:
                    yield member | {"error": str(error)}


def _extract_member(
    files: Files,
    target: _ExtractionTarget | None,
    archive: zipfile.ZipFile,
    member: dict,
) -> dict:
    if target and not _is_writable(files, target.root, member["file_path"]):
        raise _InvalidMemberError(f"{member['file_path']!r} can't be written")
    digest = hashlib.sha256()
    size = 0
    staging_path = target and f"{target.drafts}/{uuid.uuid4().hex}"
    with (
        files.create(staging_path)
        if staging_path
        else nullcontext(pa.MockOutputStream())
    ) as output:
        for chunk in _read_member_chunks(archive, member):
            size += output.write(chunk)
            digest.update(chunk)
    return {"byte_count": size, "sha256": digest.hexdigest(), "draft": staging_path}


def _is_writable(files: Files, root: str, path: str) -> bool:
    segments = path.encode().split(b"/")
    within_limits = (
        max(map(len, segments)) <= _LONGEST_NAME
        and len(f"{root}/{path}".encode()) <= _LONGEST_PATH
    )
    return (
        within_limits and segments[-1] != b"." and not files.is_obstructed(root, path)
    )


def _move_staged_files(
    files: Files, root: str, members: Iterator[dict]
) -> Iterator[dict]:
    for member in members:
        files.move(member["draft"], f"{root}/{member['file_path']}")
        yield member


def _read_member_chunks(archive: zipfile.ZipFile, member: dict) -> Iterator[bytes]:
    try:
        with archive.open(archive.infolist()[member["member_no"]]) as content:
            while chunk := content.read(CHUNK_BYTES):
                yield chunk
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _InvalidMemberError(repr(error)) from error
