"""Keyed tables in a relational database, with the same ``upsert`` and ``read`` interface as ``Store``.

Executors load a staging table in parallel and one standard ``MERGE`` (PostgreSQL 15 or later)
applies it, so upserts are atomic and never collect rows on a single Spark node. Tables have only
their documented columns, so other applications can also write to them.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.schemas import TIMESTAMP, TEXT
from tripflow.sinks.store import Table
from tripflow.workspace import create_empty_df

_KEY_SQL_TYPE = "VARCHAR(512)"


class Database:
    """A JDBC database. Each read or write uses up to ``connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        self._login = {
            name: value
            for name, value in {"user": user, "password": password}.items()
            if value
        }
        self._connections = connections

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, creating the table if it doesn't exist. Keys must be unique within ``df``."""
        if not self._exists(table):
            self._create(table)
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._load(
            staging_table,
            table,
            create_empty_df(self.spark, table.schema),
            mode="errorifexists",
        )
        try:
            self._load(staging_table, table, df, mode="append")
            self._execute(build_merge_statement(table, staging_table))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, using balanced range partitions on its first timestamp column."""
        if not self._exists(table):
            return create_empty_df(self.spark, table.schema)
        df = self.spark.read.jdbc(
            self._url,
            table.name,
            predicates=self._ranges(table),
            properties=self._login,
        )
        return df.select(
            [
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
        )

    def ask(self, table: Table, query: str, schema: StructType) -> DataFrame:
        """Run a single query against a consistent database snapshot. The result should be small.

        The ``{table}`` and ``{<column>}`` placeholders are replaced with the database's identifiers.
        """
        if not self._exists(table):
            return create_empty_df(self.spark, schema)
        df = self._select(
            query.format(table=table.name, **self._spellings(table))
        ).toDF(*schema.names)
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    def snapshot(self) -> "Database":
        """Return ``self``. Unlike ``Store``, this has no snapshot isolation; use ``ask`` for consistent reads."""
        return self

    def _ranges(self, table: Table) -> list[str] | None:
        """Build disjoint predicates covering all rows. The database counts rows; Spark computes the quantiles."""
        timestamp_cols = [
            self._spellings(table)[field.name]
            for field in table.schema
            if field.dataType == TIMESTAMP
        ]
        if not timestamp_cols or self._connections < 2:
            return None
        partition_col = timestamp_cols[0]
        quantiles = [i / self._connections for i in range(1, self._connections)]
        counts = self._select(
            f"SELECT {partition_col}, COUNT(*) AS n FROM {table.name} GROUP BY {partition_col}"
        ).toDF("at", "n")
        (split_points,) = counts.agg(
            F.percentile(F.unix_seconds("at"), quantiles, F.col("n").cast("long"))
        ).first()
        bounds = sorted(
            {
                f"'{datetime.fromtimestamp(ts):%Y-%m-%d %H:%M:%S}'"
                for ts in split_points or [0]
            }
        )
        inner_ranges = (
            f"{partition_col} >= {low} AND {partition_col} < {high}"
            for low, high in pairwise(bounds)
        )
        return [
            f"{partition_col} < {bounds[0]} OR {partition_col} IS NULL",
            *inner_ranges,
            f"{partition_col} >= {bounds[-1]}",
        ]

    def _select(self, query: str) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, f"({query}) asked", properties=self._login
        )

    def _spellings(self, table: Table) -> dict[str, str]:
        return {
            name.lower(): f'"{name}"'
            for name in self._select(f"SELECT * FROM {table.name}").columns
        }

    def _create(self, table: Table) -> None:
        self._load(
            table.name,
            table,
            create_empty_df(self.spark, table.schema),
            mode="errorifexists",
        )
        self._execute(
            f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} ({_format_column_list(table.keys)})"
        )

    def _load(self, target_name: str, table: Table, df: DataFrame, mode: str) -> None:
        writer = df.select(table.schema.names).write.options(
            numPartitions=self._connections, batchsize=10_000
        )
        if text_key_types := [
            f"{key} {_KEY_SQL_TYPE}"
            for key in table.keys
            if table.schema[key].dataType == TEXT
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(text_key_types))
        writer.jdbc(self._url, target_name, mode, self._login)

    def _exists(self, table: Table) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._login)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


def build_merge_statement(table: Table, staging_table: str) -> str:
    """Build the ``MERGE`` statement that upserts a staging table into ``table`` by key."""
    columns = table.schema.names
    merge_condition = " AND ".join(f't."{key}" = s."{key}"' for key in table.keys)
    updates = ", ".join(
        f'"{name}" = s."{name}"' for name in columns if name not in table.keys
    )
    return (
        f"MERGE INTO {table.name} t USING {staging_table} s ON {merge_condition} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, 's.')})"
    )


def _format_column_list(columns: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in columns)
