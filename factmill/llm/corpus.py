"""Corpus table readers and document-level helpers shared by several operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from factmill.operators.sizing import broadcast_limit
from factmill.operators.skew import with_running_totals
from factmill.sources.storage import Folder, materialize
from factmill.sources.tables import table_path
from factmill.sources.task_files import TaskFolder

# Sentinel that replaces null IDs when sorting.
MAX_ID = 2**63 - 1
# A file up to this size may contain a single row group, which only one task can read.
_SINGLE_SPLIT_BYTES = 256 << 20
_ALIGNMENT = 64


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<data_dir>/<name>.parquet``, a file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of long texts, repartitioning across all cores if it is a single small file."""
    docs = read_corpus(spark, data_dir, name)
    location = Folder(spark, table_path(data_dir, name))
    if location.is_folder() or location.size() > _SINGLE_SPLIT_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def sanitized_text(column: str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Sorts by ID, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(MAX_ID)).alias("id"),
        xxhash64(col("text").cast("string"), doc_id.isNull()).alias("text_hash"),
    )


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack documents into a ``row`` struct and join ``attributes``, one narrow row per ``key``.

    The struct prevents name collisions between the caller's columns and the operator's. A shuffle
    hash join avoids sorting the texts.
    """
    packed = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return packed.join(attributes.hint("shuffle_hash"), "key", how)


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``new_columns`` or replacing those of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def bounded_sample(rows: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically, by lowest hash of ``key_cols``."""
    n_rows = rows.count()
    if n_rows <= max_rows:
        return rows
    sample_key = pmod(xxhash64(*key_cols), lit(2**53)) / 2**53
    # Pre-filter so that the top-k does not collect ``max_rows`` rows from every partition.
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 10) / n_rows
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def broadcast_batches(rows: DataFrame, row_size: Column) -> Iterator[pa.Table]:
    """Split distinct ``rows`` into Arrow tables whose total ``row_size`` fits in a broadcast.

    Always yields at least one batch. Rows with the same leading columns tend to share a batch.
    """
    limit = broadcast_limit(rows.sparkSession)
    if (rows.agg(F.sum(row_size)).first()[0] or 0) <= limit:
        yield rows.toArrow()
        return
    batched = with_running_totals(rows, rows.columns, before=row_size)
    batched = materialize(
        batched.withColumn("batch", floor(col("before") / limit)), "batches"
    )
    for (batch_id,) in sorted(batched.select("batch").distinct().collect()):
        yield batched.filter(col("batch") == batch_id).select(*rows.columns).toArrow()


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the result of a step that shuffled the corpus, and release its shuffle files.

    Spark only deletes those files at the next garbage collection, which may be half an hour away
    unless forced. Until then they would compete for disk space with the next step's files.
    """
    materialized = materialize(rows, name)
    # Spark's listeners keep a reference to the last query, so run another one before the GC.
    materialized.isEmpty()
    rows.sparkSession._jvm.System.gc()
    return materialized


def broadcast_model(docs: DataFrame, model: object) -> Broadcast:
    """Broadcast a model together with its code, so executors do not need this package installed."""
    return docs.sparkSession.sparkContext.broadcast(_PickledByValue(model))


@dataclass(frozen=True)
class MemoryMappedModel:
    """A model whose arrays are stored in a shared file that tasks memory-map instead of copying."""

    folder: TaskFolder
    name: str
    # The pickled model without its arrays, and the (offset, length) of each array in the file.
    frame: bytes
    extents: list[tuple[int, int]]

    @classmethod
    def of(cls, model: object, folder: TaskFolder) -> MemoryMappedModel:
        buffers, extents, content = [], [], bytearray()
        pickled = cloudpickle.dumps(model, protocol=5, buffer_callback=buffers.append)
        for buffer in buffers:
            extents.append((len(content), buffer.raw().nbytes))
            content += buffer.raw()
            content += bytes(-len(content) % _ALIGNMENT)
        return cls(folder, folder.add(content, ".bin"), pickled, extents)

    def open(self) -> object:
        content = self.folder.memory_map(self.name).read_buffer()
        return pickle.loads(
            self.frame, buffers=[content.slice(*extent) for extent in self.extents]
        )


@dataclass(frozen=True)
class _PickledByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast would pickle its class by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
