"""Data lake layout: the directories, stores and topic of a deployment."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tripflow.filesystem import Location
from tripflow.settings import Settings
from tripflow.sinks.database import Database
from tripflow.sinks.store import Store
from tripflow.sources.topic import FolderTopic, KafkaTopic, Topic
from tripflow.workspace import new_scratch_path

ServingStore = Store | Database


@dataclass(frozen=True)
class Lake:
    """A deployment's storage. Stores are single-writer, so concurrent jobs write to separate stores."""

    spark: SparkSession
    settings: Settings
    _stores: dict[str, Store] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: str) -> "Lake":
        """Create an empty temporary lake that lasts for the lifetime of the application."""
        return cls(spark, Settings(new_scratch_path(spark, "lake"), **settings))

    def path(self, *parts: str) -> str:
        return "/".join([self.settings.lake_root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver", "trips")

    @property
    def gold(self) -> Store:
        return self.store("gold")

    @property
    def quarantine(self) -> Store:
        """The store for unreadable archives and rejected lines from batch jobs."""
        return self.store("quarantine")

    @property
    def live(self) -> ServingStore:
        """The serving store for five-minute availability windows."""
        return self._serving("live")

    @property
    def stations(self) -> ServingStore:
        """The serving store for the bridge table that maps live station IDs to short codes."""
        return self._serving("stations")

    @property
    def topic(self) -> Topic:
        servers = self.settings.kafka_servers
        name = self.settings.kafka_topic
        return (
            KafkaTopic(servers, name)
            if servers
            else FolderTopic(self.path("topics", name))
        )

    def store(self, name: str) -> Store:
        """Return the named store. Instances are cached because each tracks its own writes for cleanup."""
        store = Store(self.spark, self.path(name), float(self.settings.keep_seconds))
        return self._stores.setdefault(name, store)

    def stores(self) -> list[Store]:
        """Return all stores in the lake that have been written to."""
        names = Location(self.spark, self.path()).children()
        return [
            self.store(name)
            for name in names
            if Location(self.spark, self.path(name, "commits")).exists()
        ]

    def checkpoint(self, job_name: str) -> str:
        return self.path("checkpoints", job_name)

    def _serving(self, name: str) -> ServingStore:
        settings = self.settings
        if settings.database_url:
            return Database(
                self.spark,
                settings.database_url,
                settings.database_user,
                settings.database_password,
            )
        return self.store(name)
