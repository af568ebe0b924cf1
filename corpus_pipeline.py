"""Pipeline that turns raw documents into packed training sequences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factmill.llm import stages
from factmill.llm.corpus import read_documents
from factmill.llm.stage_store import StageStore

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.dedup_lines),
    ("jaccard_join", stages.dedup_documents),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage is checkpointed to a Parquet table of the same name, which the next stage reads.
    Rerunning with an interrupted run's output directory resumes after the last completed stage.
    """
    store = StageStore(spark, sf_dir, output_dir)
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = store.result_of(name, partial(stage, spark, df, sf_dir))
    return df
