"""Storage layer for job output tables and reports."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from callworthy.operators.keys import require_primary_key
from callworthy.runtime import run_concurrently, create_scratch_dir
from callworthy.sources import files

log = logging.getLogger(__name__)

_PRIMARY_KEY = "primary_key"
_PART = "part"
_RECEIPT_FILE = "_receipt.json"
_VERSION_FILE = "_version.json"
_STAGING_DIR = "_staging"
_RETIRED_DIR = "_retired"


class SchemaChangeError(ValueError):
    """Raised when an overwrite with ``keep_schema`` would change the table's schema."""


@dataclass(frozen=True)
class Warehouse:
    """A collection of named tables under one root directory.

    If ``database`` is set, overwritten tables are also registered in the Spark catalog and read through it.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    file_format: str = "parquet"
    _own_versions: dict[str, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        if (
            self.database
            and name.isidentifier()
            and self.spark.catalog.tableExists(f"{self.database}.{name}")
        ):
            return self.spark.table(f"{self.database}.{name}")
        return self.spark.read.format(self.file_format).load(self.path(name))

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        primary_key: str | None = None,
        keep_schema: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return the written data. Schema changes are rejected if ``keep_schema`` is set.

        Data is written to a staging directory and swapped in only once complete, so a failed write leaves the
        existing table intact. If given, ``primary_key`` is validated first and recorded in the table's metadata.
        """
        if (
            keep_schema
            and self._has_files(name, "*")
            and self.read(name).dtypes != df.dtypes
        ):
            raise SchemaChangeError(
                f"{name} has the columns {self.read(name).dtypes}, not {df.dtypes}."
            )
        if primary_key:
            df = require_primary_key(df, primary_key).withMetadata(
                primary_key, {_PRIMARY_KEY: True}
            )
        version = uuid.uuid4().hex
        try:
            staged_path = self._stage(f"{_STAGING_DIR}/{version}", df, partition_by)
            files.write_json(
                self.spark,
                f"{staged_path}/{_VERSION_FILE}",
                {"version": version, _PRIMARY_KEY: primary_key},
            )
            self._publish(name, staged_path, version)
        finally:
            files.delete_scratch_dir(self.spark, self.path(f"{_STAGING_DIR}/{version}"))
        if self.database and name.isidentifier():
            self._register(name)
            return self.read(name).select(*df.columns)
        return self.spark.read.load(
            self.path(name), self.file_format, df.schema
        ).select(*df.columns)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.overwrite, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def retired(self, name: str) -> list[str]:
        """List archived table versions from earlier runs, oldest first, for a retention policy to expire."""
        return sorted(files.glob(self.spark, self.path(f"{_RETIRED_DIR}/{name}/*")))

    def primary_key(self, name: str) -> str | None:
        return self._version_notes(self.path(name)).get(_PRIMARY_KEY)

    def append(self, name: str, partition_id: int, df: DataFrame) -> None:
        """Add a numbered partition to a log table. Rewriting a partition replaces it, so retries are idempotent."""
        df.write.save(
            f"{self.path(name)}/{_PART}={partition_id}", self.file_format, "overwrite"
        )

    def read_log(self, name: str) -> DataFrame | None:
        """Read all partitions of a log table, or return None if none has been written."""
        if not self._has_files(name, f"{_PART}=*/*"):
            return None
        return (
            self.spark.read.format(self.file_format).load(self.path(name)).drop(_PART)
        )

    def report(self, job: str, **metrics: object) -> None:
        """Log a job's metrics and save them alongside the reports from its earlier runs."""
        log.info("%s: %s", job, metrics)
        files.write_json(
            self.spark, self.path(f"reports/{job}/{_utc_timestamp()}.json"), metrics
        )

    def last_report(self, job: str) -> dict | None:
        report_paths = files.glob(self.spark, self.path(f"reports/{job}/*.json"))
        return files.read_json(self.spark, max(report_paths)) if report_paths else None

    def sign_off(self, name: str, input_fingerprint: str, **metadata: object) -> dict:
        """Write a completion marker that identifies the table's inputs. Overwriting the table invalidates it."""
        marker = {"made_from": input_fingerprint, **metadata}
        files.write_json(self.spark, f"{self.path(name)}/{_RECEIPT_FILE}", marker)
        return marker

    def receipt(self, name: str, input_fingerprint: str) -> dict | None:
        """Return the completion marker written by ``sign_off`` if it matches ``input_fingerprint``, otherwise None."""
        path = f"{self.path(name)}/{_RECEIPT_FILE}"
        marker = (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )
        return marker if marker.get("made_from") == input_fingerprint else None

    def signed_off(self, pattern: str) -> list[str]:
        """List the directories of completed tables whose names match a glob pattern."""
        marker_paths = files.glob(self.spark, f"{self.path(pattern)}/{_RECEIPT_FILE}")
        return [path.removesuffix(f"/{_RECEIPT_FILE}") for path in marker_paths]

    def _has_files(self, name: str, pattern: str) -> bool:
        paths = files.glob(self.spark, f"{self.path(name)}/{pattern}")
        return any(not path.rpartition("/")[2].startswith(("_", ".")) for path in paths)

    def _version_notes(self, table_dir: str) -> dict:
        path = f"{table_dir}/{_VERSION_FILE}"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _stage(
        self, staging_dir: str, df: DataFrame, partition_by: Sequence[str]
    ) -> str:
        df.write.save(
            self.path(f"{staging_dir}/rows"),
            self.file_format,
            partitionBy=list(partition_by),
        )
        if not partition_by or self._has_files(f"{staging_dir}/rows", "*"):
            return self.path(f"{staging_dir}/rows")
        # An empty partitioned write produces no files, so write it unpartitioned to preserve the schema.
        return self._stage(f"{staging_dir}/empty", df, ())

    def _publish(self, name: str, staged_path: str, version: str) -> None:
        """Swap in the staged directory. The previous version is archived unless this instance wrote it."""
        spark = self.spark
        table_path = self.path(name)
        retired_path = self.path(f"{_RETIRED_DIR}/{name}/{_utc_timestamp()}-{version}")
        if table_existed := self.exists(name):
            files.move(spark, table_path, retired_path)
        try:
            files.move(spark, staged_path, table_path)
        except Exception:
            if table_existed:
                files.move(spark, retired_path, table_path)
            raise
        spark.catalog.refreshByPath(table_path)
        if (
            name in self._own_versions
            and self._version_notes(retired_path).get("version")
            == self._own_versions[name]
        ):
            files.delete_scratch_dir(spark, retired_path)
        self._own_versions[name] = version

    def _register(self, name: str) -> None:
        catalog = self.spark.catalog
        table = f"{self.database}.{name}"
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table, and registering it anew would drop its data."
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
        catalog.createTable(table, self.path(name), self.file_format)
        if any(column.isPartition for column in catalog.listColumns(table)):
            catalog.recoverPartitions(table)


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
