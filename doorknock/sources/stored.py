"""Versioned Parquet tables that jobs update without ever modifying or deleting a file.

Every write goes to a new numbered subfolder, which is committed only once Spark has written its ``_SUCCESS``
marker. A failed run therefore leaves the table unchanged, and a query plan that reads the table stays
valid while the table is updated. Concurrent writers are not supported.

Versions are stored under ``_versions``, which Parquet readers ignore, so they never mix old and new rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_xor, desc, rank, xxhash64
from pyspark.sql.types import StructType

from doorknock.operators.joins import join_lookup
from doorknock.workspace import list_paths, path_exists, create_settings_table

# The folder name encodes the version, write mode, upsert key and micro-batch ID,
# for example "version=000000007-upsert.batch_id.slot-12".
_VERSION = re.compile(
    r"version=(?P<number>\d+)-(?P<kind>full|append|upsert)(?:\.(?P<key>[\w.]+))?(?:-(?P<increment>\d+))?"
)
_VERSIONS = "_versions"

# Compact the table after this many upserts to keep reads cheap.
MAX_UPSERTS = 64


class StoredTable:
    """A table made up of the latest full snapshot in a folder plus the deltas written since.

    With a ``key``, added rows are upserted on that key; readers do not need to know it.
    With a ``schema``, the table reads as empty before its first write. Writes that pass ``increment``
    (a streaming micro-batch ID) are idempotent, however often the micro-batch is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._versions = f"{self.folder}/{_VERSIONS}"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return self.schema.fieldNames()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(map(self._is_complete, reversed(self._started())))

    def holds(self, increment: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return self._written(self._started(), increment) is not None

    def plain_folder(self) -> str:
        """Return the current snapshot's Parquet path, relative to the table folder. The table must have no deltas."""
        [version] = self._current()
        return f"{_VERSIONS}/{version[0]}"

    def read(self) -> DataFrame:
        """Return the table's current rows, merging any upserts on read."""
        versions = self._current()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"no table is stored in {self.folder}")
            return create_settings_table(self.spark, [], self.schema)
        if not versions[-1]["key"]:
            return self._scan(versions)
        key = versions[-1]["key"].split(".")
        upserts_df = self._scan(versions[1:], basePath=self._versions)
        version_rank = rank().over(Window.partitionBy(*key).orderBy(desc("version")))
        latest_df = (
            upserts_df.withColumn("version", version_rank)
            .filter("version = 1")
            .drop("version")
        )
        unchanged_df = join_lookup(
            self._scan(versions[:1]),
            upserts_df.select(key).distinct(),
            key,
            "left_anti",
        )
        return latest_df.unionByName(unchanged_df)

    def replace(self, df: DataFrame, increment: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._as_stored(df, self._write(df, "full", increment))

    def replace_if_changed(self, df: DataFrame) -> None:
        """Overwrite the table only if ``df`` differs, so polling adds no redundant versions. Rows must be distinct."""
        if not self.exists() or checksum(df) != checksum(self.read()):
            self.replace(df)

    def replace_by(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite the table with ``df``, partitioned by ``partition_col``. ``df`` must not be empty."""
        self._write(df, "full", None, partition_col)

    def add(self, df: DataFrame, increment: int | None = None) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows, read back from storage."""
        if not self.exists():
            return self.replace(df, increment)
        if not self.key:
            return self._as_stored(df, self._write(df, "append", increment))
        path = self._write(df, ".".join(["upsert", *self.key]), increment)
        if len(self._current()) > MAX_UPSERTS:
            self.compact()
        return self._as_stored(df, path)

    def add_unseen(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose ``join_keys`` values are not already in the table."""
        if self.exists():
            df = join_lookup(
                df, self.read().select(*join_keys).distinct(), join_keys, "left_anti"
            ).select(df.columns)
        return self.add(df)

    def start_from(self, initial_df: DataFrame) -> DataFrame:
        """Return the table's current rows, initializing it from ``initial_df`` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)

    def compact(self) -> None:
        """Merge the current snapshot and its deltas into a new full snapshot."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, for external storage cleanup."""
        active_names = {version[0] for version in self._current()}
        latest_name = max(active_names, default="")
        inactive_names = (
            version[0] for version in self._started() if version[0] not in active_names
        )
        return [
            f"{self._versions}/{name}" for name in inactive_names if name < latest_name
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        increment: int | None,
        partition_by: str | None = None,
    ) -> str:
        all_versions = self._started()
        if increment is not None:
            kind = f"{kind}-{increment}"
            if version := self._written(all_versions, increment):
                # A replayed micro-batch must still be fully evaluated so that the stream rebuilds its state.
                df.write.format("noop").mode("append").save()
                return f"{self._versions}/{version[0]}"
        next_version = (
            max((int(version["number"]) for version in all_versions), default=0) + 1
        )
        path = f"{self._versions}/version={next_version:09d}-{kind}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, partitionBy=partition_by)
        return path

    def _as_stored(self, df: DataFrame, path: str) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(path)

    def _scan(self, versions: Sequence[re.Match], **options: str) -> DataFrame:
        paths = [f"{self._versions}/{version[0]}" for version in versions]
        return self.spark.read.load(paths, "parquet", self.schema, **options)

    def _started(self) -> list[re.Match]:
        names = sorted(
            path.split("/")[-1]
            for path in list_paths(self.spark, self._versions, "version=*")
        )
        return [version for version in map(_VERSION.fullmatch, names) if version]

    def _written(self, versions: Sequence[re.Match], increment: int) -> re.Match | None:
        return next(
            (
                v
                for v in versions
                if v["increment"] == str(increment) and self._is_complete(v)
            ),
            None,
        )

    def _is_complete(self, version: re.Match) -> bool:
        return path_exists(self.spark, f"{self._versions}/{version[0]}/_SUCCESS")

    def _current(self) -> list[re.Match]:
        """Return the latest full snapshot and the committed deltas after it, without checking older versions."""
        active_versions = []
        for version in reversed(self._started()):
            if self._is_complete(version):
                active_versions.append(version)
                if version["kind"] == "full":
                    break
        return active_versions[::-1]


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the stored table in ``folder`` with ``df`` and return the written rows, read back from storage."""
    return StoredTable(df.sparkSession, folder).replace(df)


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current rows of the stored table in ``folder``."""
    return StoredTable(spark, folder).read()


def checksum(df: DataFrame) -> int | None:
    """Return an order-independent hash of ``df``. Rows must be distinct."""
    return df.select(bit_xor(xxhash64("*"))).first()[0]
