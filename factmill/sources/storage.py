"""Directory and Parquet table helpers for the cluster's shared file system.

Intermediate results are written to shared storage, never cached or stored on executors, so losing
an executor only requires rerunning its active tasks.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_LOG = logging.getLogger(__name__)
_MANIFEST_FILE = "manifest.json"
_SCOPE_PROPERTY = "factmill.scratchScope"
# Spark's own _SUCCESS marker may be disabled on some clusters.
COMPLETE_MARKER = "_COMPLETE"


class Folder:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._jvm_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def count_files(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries under the directory that match ``pattern``."""
        matches = self._fs.globStatus(self._jvm_path(self._path, pattern)) or []
        return [status.getPath().toString() for status in matches]

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator[None]:
        """Create a new directory and delete it when the block exits, even on failure."""
        self.create_temporary()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    @contextmanager
    def created_until_done(self) -> Iterator[None]:
        """Create a new directory and delete it only if the block succeeds."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        yield
        self._fs.delete(self._path, True)

    def read_text(self, file_name: str) -> str | None:
        """Read a small text file in the directory, or return None if it does not exist."""
        file_path = self._jvm_path(self._path, file_name)
        if not self._fs.exists(file_path):
            return None
        with closing(self._fs.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, file_name: str, text: str) -> None:
        with closing(self._fs.create(self._jvm_path(self._path, file_name))) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._jvm_path(target)):
            raise OSError(f"could not move {self._path.toString()} to {target}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factmill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a shared directory, deleted with its ``scratch_scope`` or else on application exit."""
    path = _generate_scratch_path(spark, name)
    Folder(spark, path).create_temporary()
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block.

    Results must be written or collected before the block exits.
    """
    sc = spark.sparkContext
    path = _generate_scratch_path(spark, "scope")
    parent_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(spark, path).created_for_now():
        sc.setLocalProperty(_SCOPE_PROPERTY, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope)


def _generate_scratch_path(spark: SparkSession, name: str) -> str:
    root = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_root(
        spark
    )
    return f"{root}/factmill-{name}-{uuid.uuid4().hex}"


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for temporary output."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else create_scratch_dir(spark, "output")
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``df`` to the Parquet table at ``path``, overwriting by default, and read it back."""
    df.write.mode(mode).options(**options or {}).partitionBy(*partition_by).parquet(
        path
    )
    _LOG.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. This also gives the planner its actual size."""
    return write_table(
        df, f"{create_scratch_dir(df.sparkSession, name)}/rows", partition_by
    )


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so Spark cleans up shuffle files from completed writes."""
    spark._jvm.System.gc()


def write_manifest(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write a JSON manifest alongside the tables of the index or model at ``path``."""
    Folder(spark, path).write_text(_MANIFEST_FILE, json.dumps(metadata, indent=2))


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the manifest at ``path``, or return an empty dict if none was written."""
    return json.loads(Folder(spark, path).read_text(_MANIFEST_FILE) or "{}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a marker file recording that the write to ``path`` completed."""
    Folder(spark, path).write_text(COMPLETE_MARKER, "")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has been marked complete since it was last written."""
    return Folder(spark, f"{path}/{COMPLETE_MARKER}").exists()
