"""A store of dated snapshots in which each snapshot is applied once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import snapshots
from shipwise.sources import fs
from shipwise.sources.sinks import overwrite_table

BASE_VERSION = "base"


def snapshot_files(updates: DataFrame) -> dict[str, str]:
    """A digest of the files that hold rows of each snapshot date.

    Only the date column is read. A new file for a date changes its digest.
    """
    file = F.concat_ws(":", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    rows = updates.select(snapshots.SNAPSHOT_COLUMN, file.alias("file")).distinct().collect()
    files: dict[str, list[str]] = {}
    for date, name in rows:
        files.setdefault(date, []).append(name)
    return {date: hashlib.sha1("|".join(sorted(names)).encode()).hexdigest()[:12]
            for date, names in files.items()}


class SnapshotStore:
    """Rows derived from the base extract and from each dated snapshot, kept as versions.

    ``versions/version=base`` and ``versions/version=<date>`` hold what
    :meth:`prepare` makes of that source's rows. Applying a snapshot writes
    only its own rows, then a marker under ``_applied`` that names the date and
    the files it came from. A snapshot with a marker is not applied again; one
    without, or with new files, is rewritten in full. So a stop at any point is
    resumed without duplicates or losses, and files added for a date are taken up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def prepare(self, orders: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _version_path(self, version: str) -> str:
        return f"{self.path}/versions/version={version}"

    def markers(self) -> list[str]:
        return fs.list_names(self.spark, f"{self.path}/_applied")

    def applied(self) -> list[str]:
        return sorted({marker.split(".")[0] for marker in self.markers()})

    def apply(self, base: DataFrame, updates: DataFrame, as_of: str | None = None,
              files: dict[str, str] | None = None) -> list[str]:
        """Apply the base and every unapplied snapshot up to ``as_of``, in date order.

        With ``files`` (see :func:`snapshot_files`), a snapshot whose files
        have changed counts as unapplied.
        """
        done = set(self.markers())
        dates = [r[0] for r in snapshots.applying_snapshots(updates, as_of)
                 .select(snapshots.SNAPSHOT_COLUMN).distinct()
                 .orderBy(snapshots.SNAPSHOT_COLUMN).collect()]
        newly = []
        for version in [BASE_VERSION, *dates]:
            marker = f"{version}.{files[version]}" if files and version in files else version
            if marker in done:
                continue
            rows = base if version == BASE_VERSION else updates.where(
                F.col(snapshots.SNAPSHOT_COLUMN) == version).drop(snapshots.SNAPSHOT_COLUMN)
            overwrite_table(self.prepare(rows), self._version_path(version), f"version_{version}")
            fs.touch(self.spark, f"{self.path}/_applied/{marker}")
            newly.append(version)
        return newly

    def base(self) -> DataFrame:
        return self.spark.read.parquet(self._version_path(BASE_VERSION))

    def later(self, as_of: str | None = None) -> DataFrame:
        """The rows of all applied snapshots up to ``as_of`` with their ``snapshot_date``."""
        dates = [v for v in self.applied() if v != BASE_VERSION and (as_of is None or v <= as_of)]
        out = self.base().limit(0).withColumn(snapshots.SNAPSHOT_COLUMN, F.lit(None).cast("string"))
        for date in dates:
            out = out.unionByName(self.spark.read.parquet(self._version_path(date))
                                  .withColumn(snapshots.SNAPSHOT_COLUMN, F.lit(date)))
        return out
