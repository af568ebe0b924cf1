"""Term counts, corpus statistics and TF-IDF weights.

A ``term`` is a word or, when ``buckets`` is set, the word's bucket index from MLlib's
``HashingTF``. Downstream code handles both the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    octet_length,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    unwrap_udt,
    when,
)

from factmill.functions.arrays import let
from factmill.functions.measures import idf
from factmill.functions.text import tokens
from factmill.functions.vectors import compute_tfidf_weights
from factmill.operators.fingerprints import MappedFrequencies
from factmill.operators.sizing import (
    ROW_BYTES,
    broadcast_if_small,
    broadcast_limit,
    partition_by,
    union,
)
from factmill.sources.storage import create_scratch_dir, write_table

_LONG_TEXT_WORDS = 2000
# Maximum number of texts whose postings a task holds in memory at once.
_BLOCK_TEXTS = 2500


def count_terms(
    texts: DataFrame, text_col: str = "text", buckets: int | None = None
) -> DataFrame:
    """Replace ``text_col`` with ``terms``, an array of ``(term, tf)``.

    Terms are counted within each row, so this needs neither a shuffle nor a hash table.
    """
    other_cols = [name for name in texts.columns if name != text_col]
    if buckets is not None:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="vector", numFeatures=buckets
        )
        hashed_df = hashing_tf.transform(
            texts.select(*other_cols, tokens(text_col).alias("tokens"))
        )
        sparse_df = hashed_df.select(*other_cols, unwrap_udt("vector").alias("vector"))
        counts = arrays_zip("vector.indices", "vector.values")
        return sparse_df.select(
            *other_cols, counts.cast("array<struct<term:int,tf:int>>").alias("terms")
        )

    tokenized_df = texts.select(
        *other_cols, sort_array(tokens(text_col)).alias("tokens")
    )
    return tokenized_df.select(
        *other_cols, _run_length_encode(col("tokens")).alias("terms")
    )


def _run_length_encode(sorted_words: Column) -> Column:
    """Run-length encode sorted words into an array of ``(term, tf)``."""

    def mark_run_end(word: Column, index: Column) -> Column:
        return when(word.eqNullSafe(get(sorted_words, index + 1)), -1).otherwise(index)

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
            return struct(get(sorted_words, end).alias("term"), length.alias("tf"))

        return transform(run_ends, encode_run)

    return let(array_remove(transform(sorted_words, mark_run_end), -1), encode_runs)


def explode_terms(term_counts: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per element."""
    # With a non-outer generator, the optimizer adds an empty-array check that evaluates the array
    # a second time.
    return (
        term_counts.select("*", inline_outer("terms"))
        .drop("terms")
        .dropna(subset="term")
    )


def postings(
    texts: DataFrame, text_col: str = "text", buckets: int | None = None
) -> DataFrame:
    """Replace ``text_col`` with one row per distinct ``term`` and its frequency ``tf``."""
    if buckets is not None:
        return explode_terms(count_terms(texts, text_col, buckets))
    return word_postings(texts, text_col).drop("is_last")


def word_postings(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Build ``postings`` for unhashed words, with ``is_last`` set on exactly one row per text."""
    # This is the hot path of every search, so it avoids lambdas, which Spark interprets. It keeps
    # the last word of each sorted run and looks back to find the run length. That lookup would be
    # quadratic for very long texts, so those are run-length encoded first.
    words = col("tokens")
    index = col("at")
    term = col("term")

    def differs_at(offset: int) -> Column:
        return ~get(words, index + offset).eqNullSafe(term)

    run_length = (index + 2 - array_position(words, term)).cast("int")
    tf = (
        when(differs_at(-1), 1)
        .when(differs_at(-2), 2)
        .when(differs_at(-3), 3)
        .otherwise(run_length)
    )
    other_cols = [name for name in texts.columns if name != text_col]
    return (
        texts.select(*other_cols, sort_array(tokens(text_col)).alias("tokens"))
        .withColumn(
            "counted", when(F.size(words) > _LONG_TEXT_WORDS, _run_length_encode(words))
        )
        .select(
            *other_cols, coalesce("counted.term", words).alias("tokens"), "counted.tf"
        )
        .select("*", posexplode_outer(words).alias("at", "term"))
        .filter(differs_at(1))
        .withColumn("is_last", index == F.size(words) - 1)
        .select(
            *other_cols, "term", coalesce(get("tf", index), tf).alias("tf"), "is_last"
        )
    )


def distinct_terms_with_sentinel(text: Column | str) -> Column:
    """Return a text's distinct terms plus a null sentinel that counts texts when grouped by term."""
    return array_append(array_distinct(tokens(text)), lit(None).cast("string"))


def document_frequencies(passages: DataFrame) -> DataFrame:
    """Compute each term's document frequency ``df``. The null-term row holds the passage count."""
    exploded_df = passages.select(
        explode(distinct_terms_with_sentinel("text")).alias("term")
    )
    return exploded_df.groupBy("term").agg(count("*").alias("df"))


def term_statistics(term_counts: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute ``df`` and ``n_occurrences`` per term. The null-term row holds the passage count.

    ``term_counts`` is the output of ``count_terms``. Rows whose ``sign`` is -1 are subtracted.
    """
    terms_with_sentinel = concat("terms", array(lit(None)))
    exploded_df = term_counts.select(
        lit(sign).alias("sign"), inline(terms_with_sentinel)
    )
    return exploded_df.groupBy("term").agg(
        F.sum("sign").alias("df"), F.sum(col("sign") * col("tf")).alias("n_occurrences")
    )


@dataclass(frozen=True)
class TermModel:
    """Document frequencies over ``n_passages`` passages, with the vocabulary kept as a DataFrame.

    ``n_postings`` is the sum of all ``df``; ``size`` is the vocabulary's in-memory size in bytes.
    """

    vocabulary: DataFrame
    n_passages: int
    n_postings: int
    size: int

    @classmethod
    def fit(
        cls, passages: DataFrame, buckets: int | None = None, path: str | None = None
    ) -> TermModel:
        """Fit in one pass over the passages and write to ``path`` or a scratch directory."""
        if buckets is None:
            return cls.store(document_frequencies(passages), path)
        return cls.store(term_statistics(count_terms(passages, buckets=buckets)), path)

    @classmethod
    def store(cls, statistics: DataFrame, path: str | None = None) -> TermModel:
        """Write statistics whose null-term row holds the passage count, and load the model."""
        path = path or f"{create_scratch_dir(statistics.sparkSession, 'terms')}/rows"
        return cls.of(write_table(statistics, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermModel:
        return cls.of(spark.read.parquet(path))

    @classmethod
    def of(cls, statistics: DataFrame) -> TermModel:
        """Build a model from stored statistics whose null-term row holds the passage count."""
        is_term = col("term").isNotNull()
        totals = statistics.agg(
            F.sum(when(~is_term, col("df"))),
            F.sum(when(is_term, col("df"))),
            F.sum(octet_length(col("term").cast("string")) + ROW_BYTES),
        ).first()
        return cls(statistics.filter(is_term), *(total or 0 for total in totals))

    def idf(self) -> Column:
        """Return the inverse document frequency, computed from the ``df`` column."""
        return idf(col("df"), self.n_passages)

    def with_df(self, terms: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Add the document frequency ``df`` of each row's ``term``, or 0 if out of vocabulary.

        The vocabulary is broadcast if it fits. Otherwise only the common terms are broadcast, as
        they cover most rows and would skew a join, and only rows with rare terms are shuffled.
        Existing partitioning by ``key_cols``, which identify a text, is preserved.
        """
        if not key_cols or self.size <= broadcast_limit(terms.sparkSession):
            unshuffled_df, shuffled_df = self.split_with_df(terms)
            return (
                unshuffled_df
                if shuffled_df is None
                else union(unshuffled_df, shuffled_df)
            )

        common_vocab, rare_vocab = self._common_and_rare(terms.sparkSession)
        unmatched_df = terms.join(common_vocab, "term", "left_anti")
        rare_lookup = (
            partition_by(
                unmatched_df.select(*key_cols, "term").join(rare_vocab, "term"),
                *key_cols,
            )
            .groupBy(*key_cols)
            .agg(map_from_entries(collect_list(struct("term", "df"))).alias("rare_dfs"))
        )
        doc_freq = coalesce("df", try_element_at("rare_dfs", col("term")), lit(0))
        joined_df = terms.join(common_vocab, "term", "left").join(
            rare_lookup, list(key_cols), "left"
        )
        return joined_df.withColumn("df", doc_freq).drop("rare_dfs")

    def split_with_df(self, terms: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return ``with_df`` output split into broadcast-joined and shuffle-joined rows, if any."""
        if self.size <= broadcast_limit(terms.sparkSession):
            frequencies = broadcast_if_small(
                self.vocabulary.select("term", "df"), self.size
            )
            return terms.join(frequencies, "term", "left").fillna({"df": 0}), None
        common_vocab, rare_vocab = self._common_and_rare(terms.sparkSession)
        unmatched_df = terms.join(common_vocab, "term", "left_anti")
        return terms.join(common_vocab, "term"), unmatched_df.join(
            rare_vocab, "term", "left"
        ).fillna({"df": 0})

    def _common_and_rare(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        frequencies = self.vocabulary.select("term", "df")
        limit = broadcast_limit(spark)
        # This bounds the broadcast: fewer than n terms can each have more than 1/n of all postings.
        is_common = col("df") > self.n_postings / max(1, limit // (2 * ROW_BYTES))
        return broadcast_if_small(frequencies.filter(is_common)), frequencies.filter(
            ~is_common
        )

    def weigh(self, term_counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add ``df``, the TF-IDF ``weight`` and the per-text ``norm`` to ``(term, tf)`` rows.

        Out-of-vocabulary terms match nothing, but still contribute to the norm.
        """
        weighted_df = self.with_df(term_counts, key_cols).withColumn(
            "weight", col("tf") * self.idf()
        )
        return with_norm(weighted_df, key_cols)

    def vectorize(
        self,
        texts: DataFrame,
        key_cols: Sequence[str],
        text_col: str = "text",
        buckets: int | None = None,
    ) -> DataFrame:
        """Return TF-IDF weighted postings for the texts identified by ``key_cols``.

        The texts are partitioned by ``key_cols`` first, so their postings, which are several times
        larger, need no shuffle here or in any later step that groups by text.
        """
        return self.weigh(
            postings(partition_by(texts, *key_cols), text_col, buckets), key_cols
        )

    def weigh_in_place(
        self,
        texts: DataFrame,
        key_cols: Sequence[str],
        buckets: int | None = None,
        are_fitted: bool = False,
    ) -> DataFrame:
        """Replace ``text`` with one row per ``term``, with ``tf``, ``weight`` and ``norm``.

        Terms are looked up map-side, without a shuffle or sort. This requires Arrow because Spark
        has no hash lookup within a row. The vocabulary is broadcast if it fits, and otherwise
        memory-mapped on the executors as fingerprints. Set ``are_fitted`` if the model was fitted
        on these texts, so terms found in only one passage can be omitted from the mapping. If the
        vocabulary is still too large, this falls back to a join via ``vectorize``.
        """
        lookup_factory = self.frequencies_for_tasks(are_fitted)
        if lookup_factory is None:
            weighted_df = self.vectorize(texts, key_cols, buckets=buckets)
            return weighted_df.select(
                *texts.drop("text").columns, "term", "tf", "weight", "norm"
            )
        passthrough_df = texts.drop("text")
        n_passages = self.n_passages
        other_cols = passthrough_df.columns

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = lookup_factory()
            for batch in batches:
                for block in pa.table(batch).to_batches(_BLOCK_TEXTS):
                    counts = None if buckets is None else block["tf"]
                    row_indices, weights = compute_tfidf_weights(
                        block["term"], counts, lookup, n_passages
                    )
                    columns = [
                        *block.select(other_cols).take(row_indices).columns,
                        *weights.columns,
                    ]
                    yield pa.record_batch(columns, [*other_cols, *weights.column_names])

        if buckets is None:
            term_arrays = texts.select(*other_cols, tokens("text").alias("term"))
        else:
            term_arrays = count_terms(texts, buckets=buckets).select(
                *other_cols, "terms.term", "terms.tf"
            )
        term_type = term_arrays.schema["term"].dataType.elementType.simpleString()
        weights_ddl = f"term {term_type}, tf int, weight double, norm double"
        return term_arrays.mapInArrow(
            compute_weights, f"{passthrough_df.schema.toDDL()}, {weights_ddl}"
        )

    def vectors(self, texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return a ``terms`` array of ``(term, weight)`` for each text with a positive weight."""
        return vectors(self.vectorize(texts, key_cols), key_cols)

    def frequencies_for_tasks(
        self, in_vocab_only: bool
    ) -> Callable[[], Callable] | None:
        """Return a factory for per-task ``df`` lookups, or None if the vocabulary is too large."""
        spark = self.vocabulary.sparkSession
        frequencies = self.vocabulary.select("term", "df")
        if self.size > broadcast_limit(spark):
            mapped_vocab = MappedFrequencies.of(
                frequencies, implied_df=int(in_vocab_only)
            )
            return mapped_vocab and mapped_vocab.open
        broadcast_vocab = spark.sparkContext.broadcast(
            frequencies.toArrow().combine_chunks()
        )

        def look_up(terms: pa.Array) -> np.ndarray:
            indices = pc.index_in(terms, broadcast_vocab.value["term"])
            return broadcast_vocab.value["df"].take(indices).fill_null(0).to_numpy()

        return lambda: look_up


def with_norm(weighted_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the Euclidean ``norm`` of each text's weights to all its rows."""
    sum_of_squares = F.sum(col("weight") * col("weight")).over(
        Window.partitionBy(*key_cols)
    )
    return weighted_df.withColumn("norm", sqrt(sum_of_squares))


def vectors(weighted_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate weighted postings into one ``terms`` array of ``(term, weight)`` per text."""
    # Two primitive lists are cheaper to collect than structs; one aggregation keeps them aligned.
    agg_exprs = (collect_list(name).alias(name) for name in ("term", "weight"))
    grouped_df = (
        weighted_df.filter(col("weight") > 0).groupBy(*key_cols).agg(*agg_exprs)
    )
    return grouped_df.select(*key_cols, arrays_zip("term", "weight").alias("terms"))
