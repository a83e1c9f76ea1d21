"""Cluster utilities for shared storage, materializing intermediate results and partitioning."""

import re
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SMALL_BYTES_PER_CORE = 16 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorknock-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/doorknock/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a new scratch path if there is none."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, "output")


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, on any Hadoop-compatible file system."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path, on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and root, so that it resolves the same way on executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet, with any writer options, and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column
    pruning, and the optimizer sees the actual size of the result instead of an estimate. The files are
    deleted when the application exits.
    """
    materialized_df, fs, hadoop_path = _write_and_reload(rows, options)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits. No later plan may read them."""
    materialized_df, fs, hadoop_path = _write_and_reload(rows, options)
    try:
        yield materialized_df
    finally:
        fs.delete(hadoop_path, True)


def repartition_across_cores(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small input by its ID column to use all cores for expensive per-row work.

    A few small Parquet files have too few row groups for full parallelism. Larger inputs are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    leaf_plan = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    if (
        leaf_plan.computeStats().sizeInBytes() >= n_cores * _SMALL_BYTES_PER_CORE
        or len(rows.inputFiles()) >= n_cores
    ):
        return rows
    return rows.repartition(n_cores, id_column)


def repartition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the given columns to colocate the rows of each output file while using all cores.

    The partition count is explicit because AQE would coalesce small partitions by size, whereas the cost of
    writing small files depends on the file count.
    """
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *columns)


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles: as configured, or one per core if local and unset."""
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def create_settings_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job settings as a local relation, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _write_and_reload(rows: DataFrame, options: Mapping[str, object] | None) -> tuple:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path), *_resolve_hadoop_path(
        spark, path
    )


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
