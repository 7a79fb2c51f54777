"""Versioned output tables with atomic writes.

Spark's overwrite mode deletes the old files before the new ones exist, and append mode exposes a failed job's files.
Here, every write goes to a new version directory and becomes visible only once an empty commit marker is created::

    wages/version=1/part-*.parquet
    wages/version=2/part-*.parquet
    wages/_published/1.full          full snapshot
    wages/_published/2.patch         rows appended or upserted since the snapshot

A patch writes only its own rows, regardless of table size. Files are never deleted, so concurrent readers are
safe; :meth:`StoredTable.superseded` lists what a retention job may remove. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labourpanel.operators.joins import split_by_keys
from labourpanel.session import new_scratch_dir, observe_metrics
from labourpanel.sources import files
from labourpanel.sources.csv_files import replace_csv_table
from labourpanel.sources.inputs import MissingInput, empty_table

log = logging.getLogger(__name__)

OutDir = str | os.PathLike | None

# Upserts are merged on read with a join. At each multiple of this many patches, they are compacted into a new full
# version if their total size has reached that of the base version, which bounds write amplification by a constant.
MAX_PATCHES = 100

# At or above this size, a second scan is worthwhile: it keeps unpatched rows out of the merge join's shuffle.
LARGE_TABLE_BYTES = 8 << 20

# Schema and key metadata, stored with every version so that a table can be read by name alone.
LAYOUT_FILE = "_layout.json"

VersionKind = Literal["full", "patch"]


class Version(NamedTuple):
    number: int
    kind: VersionKind
    label: str = ""


def _drop_superseded(rows: DataFrame, patch_keys: DataFrame) -> DataFrame:
    """Drop rows whose key has a later ``version`` in ``patch_keys``. Rebalancing lets Spark split a hot key."""
    key_columns = patch_keys.drop("version").columns
    latest = (
        patch_keys.groupBy(key_columns)
        .agg(F.max("version").alias("version"))
        .hint("rebalance")
    )
    key_conditions = [
        F.col(f"stored.{name}") == F.col(f"latest.{name}") for name in key_columns
    ]
    is_superseded = F.col("stored.version") < F.col("latest.version")
    return rows.alias("stored").join(
        latest.alias("latest"), [*key_conditions, is_superseded], "left_anti"
    )


@dataclass
class StoredTable:
    """A versioned Parquet table. If ``key`` is set, a patch replaces all earlier rows with matching keys.

    If ``csv_copy`` is set, that directory always holds a CSV export of only the current rows, for external readers.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    csv_copy: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def exists(self) -> bool:
        return bool(self._published())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        live_versions = self._live()
        if not live_versions:
            raise MissingInput(f"Table {self.path} has not been written.")
        rows = (
            self._resolve(live_versions)
            if self.key and len(live_versions) > 1
            else self._load(live_versions)
        )
        return rows.drop("version")

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the declared schema before the first write."""
        return self.read() if self.exists() else empty_table(self.spark, self.schema)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows to a new version that is invisible to readers until it is published."""
        self.schema = self.schema or rows.schema
        number = max(self._written(), default=0) + 1
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        rows.write.partitionBy(*self.partition_by).parquet(self._folder(number))
        metadata = {"schema": self.schema.jsonValue(), "key": list(self.key)}
        files.create(
            self.spark, f"{self._folder(number)}/{LAYOUT_FILE}", json.dumps(metadata)
        )
        return StagedWrite(self, number)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table atomically. Readers see the previous snapshot until the write completes."""
        self.stage(rows).publish()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows atomically. ``label`` is an idempotency key: if reused, rows are staged but not published."""
        staged = self.stage(rows)
        if not label or all(version.label != label for version in self._published()):
            staged.publish("patch", label)

    def upsert(self, rows: DataFrame) -> None:
        """Replace the stored rows for every key in ``rows``. The operation is atomic and idempotent."""
        if not self.key:
            raise ValueError(f"Table {self.path} has no key to upsert by.")
        self.append(rows)
        self.compact_if_due()

    def compact_if_due(self) -> None:
        base, *patches = self.folders()
        if patches and len(patches) % MAX_PATCHES == 0:
            if sum(files.size(self.spark, patch) for patch in patches) >= files.size(
                self.spark, base
            ):
                self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the version directories that make up the current snapshot."""
        return [self._folder(number) for number in self._live()]

    def superseded(self) -> list[str]:
        """Return the directories of superseded versions and abandoned staged writes."""
        live = self._live()
        return [
            self._folder(n)
            for n in sorted(self._written())
            if n < max(live, default=0) and n not in live
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def _written(self) -> list[int]:
        names = files.list_dir(self.spark, self.path)
        return [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]

    def _published(self) -> list[Version]:
        markers = (
            name.split(".", 2)
            for name in files.list_dir(self.spark, f"{self.path}/_published")
        )
        return sorted(Version(int(number), *rest) for number, *rest in markers)

    def _live(self) -> list[int]:
        published = self._published()
        base_version = max(
            (version.number for version in published if version.kind == "full"),
            default=0,
        )
        if any(
            version.kind != "patch"
            for version in published
            if version.number > base_version
        ):
            raise ValueError(
                f"Table {self.path} has a version of unknown kind and must be written anew."
            )
        return [
            version.number for version in published if version.number >= base_version
        ]

    def _resolve(self, live_versions: Sequence[int]) -> DataFrame:
        patch_keys = self._load(live_versions[1:]).select(*self.key, "version")
        if files.size(self.spark, self._folder(live_versions[0])) < LARGE_TABLE_BYTES:
            return _drop_superseded(self._load(live_versions), patch_keys)
        matched, unmatched = split_by_keys(
            self._load(live_versions[:-1]), patch_keys, self.key
        )
        return (
            _drop_superseded(matched, patch_keys)
            .unionByName(unmatched)
            .unionByName(self._load(live_versions[-1:]))
        )

    def _load(self, versions: Sequence[int]) -> DataFrame:
        paths = [files.escape_glob(self._folder(number)) for number in versions]
        rows = self.spark.read.load(
            paths, "parquet", schema=self.schema, basePath=self.path
        )
        if "version" not in rows.columns:
            # Spark cannot discover the partition column when the directories contain no data files.
            rows = rows.withColumn("version", F.lit(0))
        return rows.select(*self.schema.names, "version") if self.schema else rows


@dataclass(frozen=True)
class StagedWrite:
    """A table version that has been written but not yet published."""

    table: StoredTable
    number: int

    @property
    def folder(self) -> str:
        return self.table._folder(self.number)

    def read(self) -> DataFrame:
        return self.table._load([self.number]).drop("version")

    def publish(self, kind: VersionKind = "full", label: str = "") -> None:
        marker = f"{self.number}.{kind}.{label}".rstrip(".")
        files.create(self.table.spark, f"{self.table.path}/_published/{marker}")
        if self.table.csv_copy:
            replace_csv_table(
                self.table.read(), self.table.csv_copy, self.table.partition_by
            )


class Store:
    """The root directory for output tables: ``out_dir`` if given, otherwise a new shared scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: OutDir = None) -> None:
        self.spark = spark
        self.path = (
            os.fspath(out_dir).rstrip("/")
            if out_dir
            else new_scratch_dir(spark, "tables")
        )

    def table(
        self, name: str, schema: StructType | str | None = None, **options
    ) -> StoredTable:
        """Return a writable handle to the named table. ``options`` are passed to :class:`StoredTable`."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, **options)

    def csv_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a table exported as CSV to ``name`` and stored in ``<name>.parquet`` for splitting and pruning."""
        return self.table(
            f"{name}.parquet",
            schema,
            partition_by=partition_by,
            csv_copy=f"{self.path}/{name}",
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of any table in the store, using its saved schema and key."""
        if self.table(f"{name}.parquet").exists():
            name = f"{name}.parquet"
        folders = self.table(name).folders()
        if not folders:
            raise MissingInput(f"Table {self.path}/{name} has not been written.")
        metadata = json.loads(files.read(self.spark, f"{folders[-1]}/{LAYOUT_FILE}"))
        return self.table(
            name, StructType.fromJson(metadata["schema"]), key=metadata["key"]
        ).read()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def quarantine(self, name: str, rows: DataFrame) -> int:
        """Overwrite ``quarantine/<name>`` with the rejected rows and return the row count."""
        table = self.table(f"quarantine/{name}")
        rows, metrics = observe_metrics(rows, {"rows": F.count("*")})
        table.replace(rows)
        count = metrics.get["rows"]
        if count:
            log.warning("%d rows were quarantined in %s.", count, table.path)
        return count
