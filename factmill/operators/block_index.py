"""Single-use passage index that computes term counts and TF-IDF weights over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lower

from factmill.functions.vectors import compute_tfidf_weights
from factmill.functions.word_blocks import count_words, split_words
from factmill.operators.index import PassageIndex
from factmill.operators.terms import TermModel
from factmill.session import limit_arrow_batch_size
from factmill.sources.schemas import PASSAGE_KEY

# Queries are shipped in the task closure if they have at most this many terms.
_MAX_BROADCAST_TERMS = 4096


class BlockIndex(PassageIndex):
    """A much faster equivalent of ``PassageIndex`` for jobs that already run Python workers."""

    @classmethod
    def fit(cls, passages: DataFrame, buckets: int | None = None) -> PassageIndex:
        def count_document_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = count_words(batch["text"], buckets).flatten().field("term")
                # Add one null term per passage so that its frequency is the passage count.
                counts = pa.chunked_array(
                    [terms, pa.nulls(len(batch), terms.type)]
                ).value_counts()
                yield pa.record_batch(counts.flatten(), ["term", "df"])

        schema = f"term {'string' if buckets is None else 'int'}, df long"
        partial_counts = _lowered(passages.select("text")).mapInArrow(
            count_document_frequencies, schema
        )
        model = TermModel.store(
            partial_counts.groupBy("term").agg(F.sum("df").alias("df"))
        )
        return cls.under(model, passages, buckets)

    def _sums(self, terms: DataFrame, n_slots: int) -> DataFrame:
        query_terms = terms.limit(_MAX_BROADCAST_TERMS + 1).toArrow()
        load_frequencies = len(
            query_terms
        ) <= _MAX_BROADCAST_TERMS and self.model.frequencies_for_tasks(False)
        if not load_frequencies:
            return super()._sums(terms, n_slots)
        query_vocabulary = query_terms["term"].combine_chunks()
        query_weights, query_uses = (
            pc.list_flatten(query_terms[name])
            .fill_null(0)
            .to_numpy()
            .reshape(-1, n_slots)
            .T
            for name in ("weights", "uses")
        )
        slot_columns = {
            name: [f"{name}_{slot}" for slot in range(n_slots)]
            for name in ("dots", "uses")
        }
        sum_columns = ["norm", *slot_columns["dots"], *slot_columns["uses"]]
        n_passages = self.model.n_passages

        def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequencies = load_frequencies()
            for batch in batches:
                words = split_words(batch["text"])
                row_idx, tfidf = compute_tfidf_weights(
                    words, None, frequencies, n_passages
                )
                term_idx = (
                    pc.index_in(tfidf["term"], query_vocabulary)
                    .fill_null(-1)
                    .to_numpy()
                )
                matched_idx = np.flatnonzero(term_idx >= 0)
                row_idx, term_idx, tfidf = (
                    row_idx[matched_idx],
                    term_idx[matched_idx],
                    tfidf.take(matched_idx),
                )
                row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
                passage_weights = tfidf["weight"].to_numpy()
                dots = [
                    np.add.reduceat(weights[term_idx] * passage_weights, row_starts)
                    for weights in query_weights
                ]
                counts = [
                    np.add.reduceat(uses[term_idx], row_starts, dtype=float)
                    for uses in query_uses
                ]
                keys = batch.select(PASSAGE_KEY).take(row_idx[row_starts]).columns
                sums = [tfidf["norm"].take(row_starts), *dots, *counts]
                yield pa.record_batch([*keys, *sums], [*PASSAGE_KEY, *sum_columns])

        fields = [
            self.texts.select(PASSAGE_KEY).schema.toDDL(),
            *(f"{name} double" for name in sum_columns),
        ]
        sums = _lowered(self.texts.drop("year")).mapInArrow(
            compute_sums, ", ".join(fields)
        )
        arrays = (array(*columns).alias(name) for name, columns in slot_columns.items())
        return (
            self._dealt(sums)
            .dropDuplicates(PASSAGE_KEY)
            .select(*PASSAGE_KEY, "norm", *arrays)
        )


def _lowered(df: DataFrame) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", lower("text"))
