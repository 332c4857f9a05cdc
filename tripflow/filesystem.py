"""File operations that Spark's readers and writers don't cover.

``Location`` handles small metadata operations (commit records, renames) through the Hadoop FileSystem API.
``Files`` is a picklable client that Python tasks use to open archives and write files to exact paths.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, raising ``FileExistsError`` if it already exists."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified()} to {path}")


class OwnFolder(Location):
    """A new, uniquely named directory. It is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        self.create_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@dataclass(frozen=True)
class Files:
    """A PyArrow client for fully qualified paths that uses the Spark session's object store options."""

    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Files":
        conf = spark._jsc.hadoopConfiguration()
        options = {
            "endpoint_override": conf.get("fs.s3a.endpoint"),
            "scheme": (
                "https"
                if conf.getBoolean("fs.s3a.connection.ssl.enabled", True)
                else "http"
            ),
            "access_key": conf.get("fs.s3a.access.key"),
            "secret_key": conf.get("fs.s3a.secret.key"),
            "session_token": conf.get("fs.s3a.session.token"),
        }
        return cls({name: value for name, value in options.items() if value})

    def names_under(self, directory: str) -> list[str]:
        """List the relative paths of all files under a directory, including those Spark treats as hidden."""
        filesystem, root = self._resolve(directory)
        entries = filesystem.get_file_info(
            fs.FileSelector(root, recursive=True, allow_not_found=True)
        )
        return sorted(entry.path[len(root) + 1 :] for entry in entries if entry.is_file)

    def open(self, path: str) -> pa.NativeFile:
        filesystem, fs_path = self._resolve(path)
        return filesystem.open_input_file(fs_path)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that a failed task can be retried."""
        filesystem, fs_path = self._resolve(path)
        parent_dir = posixpath.dirname(fs_path)
        filesystem.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)

    def move(self, source: str, target: str) -> None:
        """Move a file, overwriting ``target``. Retrying a completed move is a no-op."""
        (filesystem, source_path), (_, target_path) = self._resolve(
            source
        ), self._resolve(target)
        source_exists, target_exists = (
            entry.is_file
            for entry in filesystem.get_file_info([source_path, target_path])
        )
        if source_exists or not target_exists:
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(source_path, target_path)

    def is_obstructed(self, directory: str, relative_path: str) -> bool:
        """Return whether the target path is a directory or any of its ancestors under ``directory`` is a file."""
        filesystem, root = self._resolve(directory)
        paths = accumulate(relative_path.split("/"), posixpath.join, initial=root)
        _, *ancestor_infos, target_info = filesystem.get_file_info(list(paths))
        return target_info.type == fs.FileType.Directory or any(
            entry.is_file for entry in ancestor_infos
        )

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, fs_path = re.fullmatch(
            r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.S
        ).groups()
        if scheme in (None, "file"):
            return fs.LocalFileSystem(), os.path.abspath(fs_path)
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.s3_options), host + fs_path
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{host or ''}/")
        return filesystem, root.rstrip("/") + fs_path
