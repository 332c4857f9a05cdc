"""Data quality tests, declared by table, column and kind.

Tests on the same table share one scan, and all tests share one shuffle. Values are aggregated before
the join to a parent table, so a hot key is reduced to a single row and cannot skew the join.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_KINDS = ("unique", "not_null", "relationships")

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A test on one column. ``parent`` is the table and column that a ``relationships`` test references.

    Values are compared as strings. Nulls fail only the ``not_null`` test.
    """

    kind: str
    table: str
    column: str
    parent: tuple[str, str] | None = None
    label: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in TEST_KINDS:
            raise ValueError(f"a test is one of {TEST_KINDS}, not {self.kind!r}")
        if (self.kind == "relationships") != (self.parent is not None):
            raise ValueError(
                "a relationships test needs a parent, and no other kind takes one"
            )

    @property
    def name(self) -> str:
        return self.label or f"{self.kind}_{self.table}_{self.column}"


def find_failing_values(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return one row per ``test_name`` and ``failing_value``, with the row count in ``failing_rows``."""

    def is_test_kind(kind: str) -> Column:
        return F.col("test_no").isin(
            [test_no for test_no, test in enumerate(tests) if test.kind == kind]
        )

    failures = (
        _unpivot_test_columns(
            {test_no: (test.table, test.column) for test_no, test in enumerate(tests)},
            models,
        )
        .filter(is_test_kind("not_null") == F.col("failing_value").isNull())
        .groupBy("test_no", "failing_value")
        .agg(F.count("*").alias("failing_rows"))
        .filter(~is_test_kind("unique") | (F.col("failing_rows") > 1))
    )
    if parents := {
        test_no: test.parent for test_no, test in enumerate(tests) if test.parent
    }:
        failures = failures.join(
            _unpivot_test_columns(parents, models),
            ["test_no", "failing_value"],
            "left_anti",
        )
    test_name = F.lit([test.name for test in tests])[F.col("test_no")]
    return failures.select(
        test_name.alias("test_name"), "failing_value", "failing_rows"
    )


def build_report(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return one row per model with its row count, and one per test with its failure count.

    ``unique`` tests count distinct duplicated values; the other kinds count failing rows.
    """
    failures = find_failing_values(tests, models)
    is_unique_test = F.col("test_name").isin(
        [test.name for test in tests if test.kind == "unique"]
    )
    all_test_names = F.explode(F.lit([test.name for test in tests]))
    node_counts = [
        failures.select(
            "test_name",
            F.lit("test"),
            F.when(is_unique_test, 1).otherwise(F.col("failing_rows")),
        ),
        failures.sparkSession.range(1, numPartitions=1).select(
            all_test_names, F.lit("test"), F.lit(0)
        ),
        *(
            df.select(F.lit(name), F.lit("model"), F.count("*"))
            for name, df in models.items()
        ),
    ]
    return (
        _union_all(df.toDF("node_name", "node_kind", "row_count") for df in node_counts)
        .groupBy("node_name", "node_kind")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("passed", F.expr("node_kind = 'model' or row_count = 0"))
    )


def _unpivot_test_columns(
    columns_by_test: Mapping[int, tuple[str, str]], models: Models
) -> DataFrame:
    """Unpivot the tested columns into (test number, value) rows, scanning each table once."""
    stack_args_by_table = defaultdict(list)
    for test_no, (table, column) in columns_by_test.items():
        stack_args_by_table[table].append(f"{test_no}, string(`{column}`)")
    return _union_all(
        models[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (test_no, failing_value)"
        )
        for table, stack_args in stack_args_by_table.items()
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
