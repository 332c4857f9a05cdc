"""Archive extraction tests. The archives are synthetic, and some are deliberately corrupt or malicious."""

import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.builders import make_df, rows, values, make_zip
from tripflow.plans import bronze
from tripflow.schemas import ARCHIVE


def save_test_archives(lake, archives: dict[str, bytes]):
    archives_df = make_df(
        lake.spark,
        ARCHIVE,
        [(path, "202605", content) for path, content in archives.items()],
    )
    return bronze.save_archives(archives_df, lake.path("raw"))


def read_files_recursively(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_corrupt_archive(compression: int, name: str = "bad.csv") -> bytes:
    """Build an archive with an intact central directory and a flipped byte in its first member."""
    content = bytearray(
        make_zip([(name, str(list(range(200)))), ("good.csv", "fine")], compression)
    )
    content[60] ^= 0xFF
    return bytes(content)


def test_landing_trip_files_is_idempotent(lake):
    older_zip = make_zip([("x.csv", "old"), ("y y.csv", "y")])
    newer_zip = make_zip([("d/x.csv", "new")])
    archives_df = save_test_archives(lake, {"a.zip": older_zip, "b.zip": newer_zip})
    first_run_rows = rows(bronze.land_trip_files(lake, archives_df))
    assert rows(bronze.land_trip_files(lake, archives_df)) == first_run_rows
    assert read_files_recursively(lake.bronze) == {
        "trips/2026/05/x.csv": b"new",
        "trips/2026/05/y y.csv": b"y",
    }


def test_corrupt_archive_is_quarantined_without_landing_files(lake):
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_zip = make_zip([("good.csv", "lost")])
    corrupt_archives = {
        f"z{method}.zip": make_corrupt_archive(method) for method in compression_methods
    }
    corrupt_archives |= {
        "no end.zip": valid_zip[:-9],
        "no start.zip": valid_zip[20:],
        "nothing.zip": b"",
    }
    accepted_archives = {
        "notes.zip": make_corrupt_archive(zipfile.ZIP_STORED, "bad.txt"),
        "no members.zip": make_zip([]),
    }
    landed_df = bronze.land_trip_files(
        lake, save_test_archives(lake, corrupt_archives | accepted_archives)
    )
    assert rows(landed_df, "bronze_path", "archive_path") == [
        ("trips/2026/05/good.csv", "notes.zip")
    ]
    assert read_files_recursively(lake.bronze) == {"trips/2026/05/good.csv": b"fine"}
    assert values(
        lake.quarantine.read(bronze.UNREADABLE_ARCHIVES), "archive_path"
    ) == sorted(corrupt_archives)


def test_storage_error_is_not_treated_as_corruption(lake):
    archive_rows = [("a.zip", "202605", lake.path("unreachable.zip"))]
    archives_df = make_df(
        lake.spark,
        "archive_path string, source_month string, location string",
        archive_rows,
    )
    with pytest.raises(PythonException, match="StorageError"):
        bronze.land_trip_files(lake, archives_df)


def test_extraction_prevents_path_traversal(lake, tmp_path):
    members = [
        ("../../out.txt", "x"),
        (f"{tmp_path}/out.txt", "x"),
        ("in/a..b.txt", "kept"),
        ("in/", ""),
    ]
    save_test_archives(lake, {"_2026/a.zip": make_zip(members)})
    bronze.extract_tree(lake, lake.path("raw"), lake.path("extracted"))
    assert read_files_recursively(lake.path("extracted")) == {
        "_2026/a/in/a..b.txt": b"kept"
    }
    assert not list(tmp_path.rglob("out.txt"))


def test_source_month_is_parsed_from_archive_file_name(lake):
    save_test_archives(
        lake,
        {"202601/JC-202606-rides.zip": b"", "202607.zip": b"", "20260701.zip": b""},
    )
    assert rows(
        bronze.list_downloaded_archives(lake.spark, lake.path("raw")),
        "archive_path",
        "source_month",
    ) == [
        ("202601/JC-202606-rides.zip", "202606"),
        ("202607.zip", "202607"),
        ("20260701.zip", None),
    ]


def test_unwritable_archives_are_quarantined_while_others_are_extracted(lake):
    unwritable_archives = {
        "clash.zip": make_zip(
            [("a", "file"), ("a/./b", "needs a folder"), ("fine", "")]
        ),
        "long.zip": make_zip([("n" * 300, "x")]),
        "dot.zip": make_zip([("a/.", "x")]),
        "x.zip": make_zip([("y", "where the next archive needs its folder")]),
    }
    save_test_archives(
        lake, unwritable_archives | {"x/y.zip": make_zip([("z", "kept")])}
    )
    for _ in range(2):
        assert values(
            bronze.extract_tree(lake, lake.path("raw"), lake.path("extracted")),
            "file_path",
        ) == ["x/y/z"]
        assert read_files_recursively(lake.path("extracted")) == {"x/y/z": b"kept"}
        assert values(
            lake.quarantine.read(bronze.UNREADABLE_ARCHIVES), "archive_path"
        ) == sorted(unwritable_archives)
