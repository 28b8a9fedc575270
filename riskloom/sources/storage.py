"""Storage helpers for output and intermediate tables.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import os
import uuid
from collections.abc import Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import is_single_machine

Location = str | os.PathLike

SUCCESS_MARKER = "_SUCCESS"
SCRATCH_ENV_VAR = "RISKLOOM_SCRATCH"

_OPEN_WORKSPACE: ContextVar[str | None] = ContextVar("open_workspace", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    Only a single-machine session may leave it unset. It then falls back to the ``RISKLOOM_SCRATCH`` environment
    variable, and finally to the Spark SQL warehouse directory.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (
        folder
        or os.environ.get(SCRATCH_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/riskloom-{label}-{uuid.uuid4().hex}"


def table_path(folder: Location, table: str) -> str:
    """Return the path of ``table`` under ``folder``. Inputs and outputs use the same layout."""
    return f"{os.fspath(folder).rstrip('/')}/{table}.parquet"


def replace_table(
    rows: DataFrame, folder: Location, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return a DataFrame that reads it back."""
    path = table_path(folder, table)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, truncating lineage and giving the optimizer accurate size statistics."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_temp(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result. It is cleaned up with the innermost active :class:`Workspace`, if any."""
    return materialize(rows, _OPEN_WORKSPACE.get())


class Workspace:
    """Context manager that holds a run's intermediate tables in a temporary directory, deleted on exit.

    A DataFrame built inside the ``with`` block must be written out before the block ends if it is needed afterwards.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "work")
        self._enclosing = _OPEN_WORKSPACE.get()
        self._views: list[str] = []

    def __enter__(self) -> "Workspace":
        self._outer = _OPEN_WORKSPACE.set(self._folder)
        return self

    def __exit__(self, *_exc_info) -> None:
        _OPEN_WORKSPACE.reset(self._outer)
        for view_name in self._views:
            self._spark.catalog.dropTempView(view_name)
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of this workspace."""
        return materialize(rows, self._folder)

    def hand_over(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to outlive this workspace. They are cleaned up with the enclosing workspace, if any."""
        return materialize(rows, self._enclosing)

    def keep_as(self, view_name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with :meth:`keep` and create or replace the temp view ``view_name``."""
        self._spark.catalog.dropTempView(view_name)
        materialized = self.keep(rows)
        materialized.createTempView(view_name)
        self._views.append(view_name)
        return materialized


def write_complete(rows: DataFrame, path: str, **options: int | str) -> None:
    """Write ``rows`` as Parquet, overwriting any partial output, and add a ``_SUCCESS`` marker on commit."""
    committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    rows.write.mode("overwrite").options(**committer_options, **options).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker written by :func:`write_complete`."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def stored_bytes(spark: SparkSession, location: Location) -> int:
    """Return the total size in bytes of all files under ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, location: Location) -> bool:
    """Return whether ``location`` is an existing directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent locations compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def path_depth(spark: SparkSession, location: Location) -> int:
    """Return the number of components in the absolute path of ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def _resolve_hadoop_path(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
