"""Checkpoint the output of pipeline stages so that an interrupted run can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factmill.operators.inference import table_digest
from factmill.sources import storage
from factmill.sources.tables import table_path

_INPUTS = ("documents", "labels", "benchmark")


class StageStore:
    """A checkpoint directory with one table per stage, valid only for its original input."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._root = storage.resolve_output_root(spark, output_dir)
        if output_dir is not None:
            self._claim([table_path(data_dir, name) for name in _INPUTS])

    def result_of(self, name: str, run_stage: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's stored output, running it first if there is no complete checkpoint."""
        path = f"{self._root}/{name}"
        if not storage.is_complete(self._spark, path):
            if storage.Folder(self._spark, path).exists():
                raise FileExistsError(
                    f"{path} is not a complete result of this pipeline"
                )
            temp_path = f"{self._root}/_{name}-{uuid.uuid4().hex}"
            with storage.scratch_scope(self._spark):
                run_stage().write.parquet(temp_path)
            storage.Folder(self._spark, temp_path).move_to(path)
            storage.mark_complete(self._spark, path)
        return self._spark.read.parquet(path)

    def _claim(self, input_paths: list[str]) -> None:
        files = self._spark.read.format("binaryFile").load(
            input_paths, recursiveFileLookup=True
        )
        manifest = {"input": table_digest(files.drop("content"))}
        stored_manifest = storage.read_manifest(self._spark, self._root)
        if not stored_manifest:
            storage.write_manifest(self._spark, self._root, manifest)
        elif stored_manifest != manifest:
            raise FileExistsError(f"{self._root} holds the stages of other input")
