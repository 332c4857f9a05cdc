"""Projections that need more than ``select``."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.workspace import get_task_slots

_RESULT_BATCH_ROWS = 4096


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parse, that is evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into every filter on it. Wrapping the value in
    ``explode`` prevents this, as a filter can't be pushed below the generator that produces its input.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as file names, across all cores.

    The explicit partition count stops adaptive query execution from coalescing them into one task.
    """
    return rows.repartition(get_task_slots(rows.sparkSession), *keys)


def map_files(
    rows: DataFrame,
    process_partition: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Process files in Python on the executors: ``process_partition`` maps a partition's rows to result rows."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            process_partition(row for batch in batches for row in batch.to_pylist())
        )
        while chunk := list(islice(results, _RESULT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)
