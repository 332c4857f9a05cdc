"""Shared utilities for multi-step jobs. Intermediate results are written to the cluster's shared
storage, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.filesystem import OwnFolder

_temporary_checkpoints: ContextVar[list[tuple[DataFrame, OwnFolder]]] = ContextVar(
    "passing"
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_application_folder(spark, _get_shared_root(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    scratch_dir = OwnFolder(
        spark, _get_application_folder(spark, _get_shared_root(spark)), label
    )
    rows.write.mode("append").parquet(scratch_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _temporary_checkpoints.get([]).append((materialized_df, scratch_dir))
    return materialized_df


def materialize_measured(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def passing_tables() -> Iterator[Callable[..., None]]:
    """Track scratch tables so that a job can free their storage as it runs.

    Yields ``cleanup_except(*retained_dfs)``, which deletes every table created by ``materialize`` within
    the block except the given DataFrames, matched by identity. Tables that remain on exit are handed
    over to the enclosing block.
    """
    checkpoints = []

    def cleanup_except(*retained_dfs: DataFrame) -> None:
        for df, scratch_dir in list(checkpoints):
            if not any(df is retained_df for retained_df in retained_dfs):
                scratch_dir.remove()
                checkpoints.remove((df, scratch_dir))

    token = _temporary_checkpoints.set(checkpoints)
    try:
        yield cleanup_except
    finally:
        _temporary_checkpoints.reset(token)
        _temporary_checkpoints.get([]).extend(checkpoints)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns their results. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy.

    On a cluster this is at least the shuffle partition count, since the cluster may scale up to match it.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    app_dir = OwnFolder(spark, root, "tripflow")
    app_dir.remove_at_exit()
    return app_dir.qualified()
