"""Storage settings."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from hearthwatt.sources.catalog import SENSORS, SOURCES, WEARABLES, TableKey

TABLE_FORMATS = ("parquet", "delta")
ENDPOINT_VARIABLE = "AWS_ENDPOINT_URL_S3"


class ConfigError(ValueError):
    """A setting is missing or invalid."""


@dataclass(frozen=True)
class LakeConfig:
    """Table locations and storage options for the data lake.

    Attributes:
        sensor_root: root path of the raw sensor tables and tables derived from them.
        wearable_root: root path of the wristband samples and tables derived only from them.
        table_format: ``parquet``, or ``delta`` if the session has the Delta Lake connector.
        endpoint: URL of an S3-compatible object store, for ``s3a://`` roots.
        files_per_batch: maximum source files per micro-batch; defaults to all new files.
        buckets: number of hash partitions for new tables keyed by device or home, so updating a
            few keys rewrites only their partitions. Existing tables keep their bucket count.
        locations: source identifier -> path, for sources outside the default locations.
    """

    sensor_root: str
    wearable_root: str
    table_format: str = "parquet"
    endpoint: str | None = None
    files_per_batch: int | None = None
    buckets: int = 64
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.sensor_root and self.wearable_root):
            raise ConfigError("sensor_root and wearable_root must not be empty")
        if self.table_format not in TABLE_FORMATS:
            raise ConfigError(
                f"table_format is {self.table_format!r}, not one of {TABLE_FORMATS}"
            )
        if self.files_per_batch is not None and self.files_per_batch < 1:
            raise ConfigError("files_per_batch must be at least 1")
        if self.buckets < 1:
            raise ConfigError("buckets must be at least 1")
        if unknown_sources := sorted(set(self.locations) - set(SOURCES)):
            raise ConfigError(
                f"locations names unknown source tables: {', '.join(unknown_sources)}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> "LakeConfig":
        """Load settings from a TOML file. The endpoint defaults to ``$AWS_ENDPOINT_URL_S3``."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            return cls(**{"endpoint": os.environ.get(ENDPOINT_VARIABLE), **settings})
        except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
            raise ConfigError(
                f"cannot take storage settings from {path}: {error}"
            ) from error

    @classmethod
    def for_export(cls, export_dir: str, output_root: str) -> "LakeConfig":
        """Configure sources at ``<export_dir>/<identifier>.parquet`` and output in ``output_root``."""
        return cls(
            sensor_root=f"{output_root}/{SENSORS}",
            wearable_root=f"{output_root}/{WEARABLES}",
            locations={name: f"{export_dir}/{name}.parquet" for name in SOURCES},
        )

    def path(self, key: TableKey) -> str:
        """Return a table's storage path."""
        if key in SOURCES.values() and key.identifier in self.locations:
            return self.locations[key.identifier]
        root = {SENSORS: self.sensor_root, WEARABLES: self.wearable_root}[key.domain]
        return f"{root.rstrip('/')}/{key.layer}/{key.name}"
