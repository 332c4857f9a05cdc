"""Readers for the input tables and the cleaned DataFrames that most reports build on."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.lake import Lake
from tripflow.operators.projection import repartition_across_cores
from tripflow.plans.dimensions import (
    DIM_STATION,
    OBSERVATION_COLUMNS,
    dim_station,
    station_ids,
    build_station_states,
)
from tripflow.plans.fact import build_fact_rows, required_silver_columns
from tripflow.plans.live_store import AVAILABILITY
from tripflow.plans.silver import clean_trips, load_silver
from tripflow.plans.station_reference import (
    STATION_REFERENCE,
    build_station_directory,
    build_station_reference,
)
from tripflow.sources.feeds import readings
from tripflow.sources.parquet import underutilizes_cores, read_parquet, stream_parquet
from tripflow.workspace import run_concurrently

TABLES = {
    "trips_bronze": schemas.BRONZE_TRIP,
    "trip_csv_lines": schemas.CSV_LINE,
    "trip_archives": schemas.ARCHIVE,
    "status_messages": schemas.MESSAGE,
    "status_snapshots": schemas.STATUS_POLL,
    "station_info_snapshots": schemas.INFORMATION_SNAPSHOT,
    "availability_history": schemas.AVAILABILITY_WINDOW,
    "truck_stops": schemas.TRUCK_STOP,
}

_PAYLOAD_IDS = {
    "trip_csv_lines": "line_no",
    "status_messages": "topic_offset",
    "status_snapshots": "poll_id",
    "station_info_snapshots": "snapshot_id",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for ``TABLES``, each stored in ``folder`` as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self._path(name), TABLES[name])

    def payloads(self, name: str) -> DataFrame:
        """Read a table of JSON or CSV payloads, repartitioning if needed so that parsing uses all cores."""
        return self._widened(self.table(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, with all rows available as a single backlog."""
        return self._widened(
            stream_parquet(self.spark, self._path(name), TABLES[name]), name
        )

    def silver(self, *columns: str, through: date | None = None) -> DataFrame:
        """Return the given columns of the cleaned trips, optionally only those starting on or before ``through``.

        Deduplication keeps the earliest record, so the date filter can safely be pushed down to the scan.
        """
        bronze = self.table("trips_bronze")
        if through:
            bronze = bronze.filter(
                F.col("started_at")
                < F.lit(through + timedelta(days=1)).cast(schemas.TIMESTAMP_NTZ)
            )
        return clean_trips(bronze, columns)

    def fact(self, *columns: str, through: date | None = None) -> DataFrame:
        """Return the given columns of the fact table, as a full refresh would build it."""
        return build_fact_rows(
            self.silver(*required_silver_columns(columns), through=through), columns
        )

    def stations(self) -> DataFrame:
        return dim_station(self.silver(*OBSERVATION_COLUMNS))

    def station_ids(self) -> DataFrame:
        return station_ids(self.silver("start_station_id", "end_station_id"))

    def bridge(self) -> DataFrame:
        return build_station_reference(self.payloads("station_info_snapshots"))

    def directory(self) -> DataFrame:
        return build_station_directory(self.bridge(), self.stations())

    def windows(self) -> DataFrame:
        return self.table("availability_history")

    def readings(self) -> DataFrame:
        return readings(self.payloads("status_messages"))

    def lake_with_silver(self) -> Lake:
        """Create a scratch lake with the silver table loaded from all bronze trips."""
        lake = Lake.scratch(self.spark)
        load_silver(lake, self.table("trips_bronze"))
        return lake

    def lake_with_history(self) -> Lake:
        """Create a scratch lake with the availability history loaded into its live store."""
        lake = Lake.scratch(self.spark)
        lake.live.upsert(AVAILABILITY, self.windows())
        return lake

    def lake_with_live_tables(self) -> Lake:
        """Create a scratch lake for the live reports, with availability history, bridge table and station dimension."""
        lake = Lake.scratch(self.spark)
        stations = build_station_states(self.silver(*OBSERVATION_COLUMNS))
        run_concurrently(
            self.spark,
            lambda: self.load_live_tables(lake),
            lambda: lake.gold.replace(DIM_STATION, stations),
        )
        return lake

    def load_live_tables(self, lake: Lake) -> None:
        """Upsert the availability history and the bridge table."""
        run_concurrently(
            self.spark,
            lambda: lake.live.upsert(AVAILABILITY, self.windows()),
            lambda: lake.stations.upsert(STATION_REFERENCE, self.bridge()),
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _widened(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition small payload tables, which compress well but are costly to parse. Large ones aren't shuffled."""
        if name in _PAYLOAD_IDS and underutilizes_cores(
            self.table(name), self._path(name)
        ):
            return repartition_across_cores(df, _PAYLOAD_IDS[name])
        return df
