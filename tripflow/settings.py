"""Deployment settings. Endpoints and credentials come from the environment and are never hardcoded."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

ENV_PREFIX = "TRIPFLOW_"


@dataclass(frozen=True)
class Settings:
    """Settings read from ``TRIPFLOW_<FIELD_NAME>`` environment variables."""

    lake_root: str
    trips_sample: str | None = None
    keep_seconds: str = "3600"
    s3_endpoint: str | None = None
    s3_tls: str | None = None
    s3_access_key: str | None = field(default=None, repr=False)
    s3_secret_key: str | None = field(default=None, repr=False)
    kafka_servers: str | None = None
    kafka_topic: str = "station_status"
    database_url: str | None = field(default=None, repr=False)
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)

    @classmethod
    def from_env(cls, env: Mapping[str, str] = os.environ) -> "Settings":
        """Load settings from the environment, treating empty variables as unset."""
        values = {
            setting.name: env.get(ENV_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        if not values["lake_root"]:
            raise ValueError(
                f"{ENV_PREFIX}LAKE_ROOT must name the folder or bucket of the lake"
            )
        return cls(**{name: value for name, value in values.items() if value})

    def spark_options(self) -> dict[str, str]:
        """Return the Spark S3A options for connecting to an S3-compatible object store."""
        options = {"access.key": self.s3_access_key, "secret.key": self.s3_secret_key}
        if self.s3_tls not in (None, "true", "false"):
            raise ValueError(
                f"{ENV_PREFIX}S3_TLS must be true or false, not {self.s3_tls!r}"
            )
        options["connection.ssl.enabled"] = self.s3_tls
        if self.s3_endpoint:
            options |= {"endpoint": self.s3_endpoint, "path.style.access": "true"}
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }
