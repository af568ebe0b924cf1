"""TF-IDF passage index and cosine similarity scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from factmill.functions.text import tokens
from factmill.operators.index_layout import IndexLayout
from factmill.operators.sizing import (
    ROW_BYTES,
    broadcast_limit,
    get_hash_partitioning,
    shuffle_partition_count,
    union,
)
from factmill.operators.skew import look_up
from factmill.operators.terms import TermModel, postings, with_norm, word_postings
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import read_manifest, write_manifest

# Target number of postings per term shard in a stored index.
SHARD_POSTINGS = 50_000_000
# Approximate cap on passages per task, since a task keeps all of its scores in memory.
_TASK_PASSAGES = 60_000
# Maximum queries scored in one aggregation. Each adds two sums to a passage's row, and Spark's
# whole-stage codegen is limited to 100 columns.
_FEW_QUERIES = 48


class IndexNotBuilt(FileNotFoundError):
    """Raised when no complete index exists at the given path."""


@dataclass(frozen=True)
class PassageIndex:
    """Inverted TF-IDF index of passages.

    ``postings`` has one row per passage and term, with ``year``, ``tf``, ``weight`` and ``norm``.
    A transient index also keeps its source ``texts``. A stored index has ``n_shards`` and optional
    ``bounds``; see ``index_layout``.
    """

    model: TermModel
    postings: DataFrame
    buckets: int | None = None
    texts: DataFrame | None = None
    n_shards: int = 0
    bounds: DataFrame | None = None

    @classmethod
    def fit(cls, passages: DataFrame, buckets: int | None = None) -> PassageIndex:
        """Fit a transient index whose postings are computed lazily and never written."""
        return cls.under(TermModel.fit(passages, buckets), passages, buckets)

    @classmethod
    def under(
        cls, model: TermModel, passages: DataFrame, buckets: int | None = None
    ) -> PassageIndex:
        """Index passages using a model already fitted on these or other passages."""
        texts = passages.select(*PASSAGE_KEY, "year", "text")
        weighted_postings = model.vectorize(texts, PASSAGE_KEY, buckets=buckets).drop(
            "df"
        )
        return cls(model, weighted_postings, buckets, texts)

    @classmethod
    def build(
        cls,
        passages: DataFrame,
        path: str,
        buckets: int | None = None,
        shard_postings: int = SHARD_POSTINGS,
        with_bounds: bool = True,
    ) -> PassageIndex:
        """Write an index to ``path``. Bounds cost an extra pass but pay off for frequent searches."""
        spark = passages.sparkSession
        write_manifest(spark, path, {"complete": False})
        model = TermModel.fit(passages, buckets, f"{path}/terms")
        layout = IndexLayout(1 + model.n_postings // shard_postings)
        texts = passages.select(*PASSAGE_KEY, "year", "text")
        weighted_postings = model.weigh_in_place(
            texts, PASSAGE_KEY, buckets, are_fitted=True
        )
        stored_postings = layout.write_postings(weighted_postings, f"{path}/postings")
        tables = {"postings": stored_postings}
        if with_bounds:
            tables["bounds"] = layout.write_bounds(
                stored_postings, model.n_passages, f"{path}/bounds"
            )
        schemas = {name: table.schema.toDDL() for name, table in tables.items()}
        manifest = {
            "complete": True,
            "buckets": buckets,
            "shards": layout.n_shards,
            "tables": schemas,
        }
        write_manifest(spark, path, manifest)
        return cls(model, buckets=buckets, n_shards=layout.n_shards, **tables)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PassageIndex:
        """Open a stored index without refitting the model."""
        manifest = read_manifest(spark, path)
        if not manifest.get("complete") or "tables" not in manifest:
            raise IndexNotBuilt(
                f"no search index at {path}; build one before searching"
            )
        model = TermModel.load(spark, f"{path}/terms")
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in manifest["tables"].items()
        }
        return cls(
            model, buckets=manifest["buckets"], n_shards=manifest["shards"], **tables
        )

    def vectorize(self, queries: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the weighted postings of each ``query_text`` without updating the model."""
        return self.model.weigh(postings(queries, "query_text", self.buckets), key)

    def scores(self, queries: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all positive query-passage cosine similarities; see ``cosine_join``."""
        size = estimate_postings_size(queries)
        query_postings = self.vectorize(queries, key)
        has_unhashed_texts = self.texts is not None and self.buckets is None
        if (
            has_unhashed_texts
            and (slots := _assign_query_slots(queries, size)) is not None
        ):
            return self._side_by_side(query_postings, slots)
        return cosine_join(self.relevant(queries, size), query_postings, size)

    def relevant(self, queries: DataFrame, size: int) -> DataFrame:
        """Return a superset of the postings matching the queries' terms and years.

        ``size`` is the result of ``estimate_postings_size`` for the queries.
        """
        year = col("year") if "year" in queries.columns else lit(None).cast("int")
        query_terms = queries.select("query_text", year.alias("year"))
        query_terms = postings(query_terms, "query_text", self.buckets)
        if self.texts is not None:
            return self._folded(query_terms.select("term"), size)
        if self.n_shards:
            return IndexLayout(self.n_shards).narrowed(self.postings, query_terms)
        return self.postings

    def _folded(self, query_terms: DataFrame, size: int) -> DataFrame:
        """Compute passage weights map-side and return the postings for the query terms.

        Terms absent from the queries only affect the norm, so they are combined into one row per
        passage before the shuffle. This avoids shuffling the texts and most of their postings.
        """
        term_lookup = query_terms.distinct().withColumn("asked", col("term"))
        term_counts = self.model.with_df(postings(self.texts, buckets=self.buckets))
        weight = col("tf") * self.model.idf()
        sentinel = lit("" if self.buckets is None else -1)
        aggregated = (
            look_up(term_counts, term_lookup, ["term"], PASSAGE_KEY, "left", size)
            .groupBy(*PASSAGE_KEY, "year", coalesce("asked", sentinel).alias("term"))
            .agg(sqrt(F.sum(weight * weight)).alias("weight"))
        )
        return with_norm(self._in_small_tasks(aggregated), PASSAGE_KEY).filter(
            col("term") != sentinel
        )

    def _side_by_side(self, query_postings: DataFrame, slots: DataFrame) -> DataFrame:
        """Compute the ``cosine_join`` result for a few queries in a single aggregation by passage.

        Each term carries an array of per-query weights, so a task holds one row of sums per
        passage instead of one row per passage-term or passage-query pair.
        """
        n_slots = slots.count()
        query_cols = slots.schema["query"].dataType.names

        def pivot_by_slot(value: Column) -> Column:
            return array(
                *(F.sum(when(col("slot") == slot, value)) for slot in range(n_slots))
            )

        normalized_weight = try_divide("weight", "norm")
        terms = (
            query_postings.withColumn("query", struct(*query_cols))
            .join(broadcast(slots), "query")
            .groupBy("term")
            .agg(
                pivot_by_slot(normalized_weight).alias("weights"),
                pivot_by_slot(lit(1)).alias("uses"),
            )
        )
        return (
            self._sums(terms, n_slots)
            .select("*", posexplode_outer("dots").alias("slot", "dot"))
            .filter(col("dot") > 0)
            .join(broadcast(slots), "slot")
            .select(
                "query.*",
                *PASSAGE_KEY,
                try_divide("dot", "norm").alias("score"),
                get("uses", "slot").cast("int").alias("n_shared"),
            )
        )

    def _sums(self, terms: DataFrame, n_slots: int) -> DataFrame:
        """Compute each passage's ``norm`` and its dot products and shared term counts per slot.

        The per-slot values are returned in ``dots`` and ``uses``. A task keeps aggregation state
        for every passage it processes, so rows are repartitioned before aggregating.
        """

        def sum_elementwise(name: str, factor: Column | int = 1) -> Column:
            return array(*(F.sum(get(name, slot) * factor) for slot in range(n_slots)))

        def aggregate_by_passage(term_counts: DataFrame) -> DataFrame:
            weight = col("weight")
            return (
                term_counts.withColumn("weight", col("tf") * self.model.idf())
                .join(broadcast(terms), "term", "left")
                .groupBy(*PASSAGE_KEY)
                .agg(
                    F.sum(weight * weight).alias("squares"),
                    count_if("is_last").alias("n_copies"),
                    sum_elementwise("weights", weight).alias("dots"),
                    sum_elementwise("uses").alias("uses"),
                )
            )

        texts = self._in_small_tasks(self.texts.drop("year"))
        map_side, shuffled = self.model.split_with_df(word_postings(texts))
        sums = aggregate_by_passage(map_side)
        if shuffled is not None:
            partial_sums = self._dealt(
                union(sums, aggregate_by_passage(self._dealt(shuffled)))
            )
            sums = partial_sums.groupBy(*PASSAGE_KEY).agg(
                *(F.sum(name).alias(name) for name in ("squares", "n_copies")),
                *(sum_elementwise(name).alias(name) for name in ("dots", "uses")),
            )
        # Duplicates of a passage inflate all of its sums equally, so correct for the copy count.
        return sums.select(
            *PASSAGE_KEY,
            sqrt(col("squares") * col("n_copies")).alias("norm"),
            "dots",
            transform("uses", lambda n: n / col("n_copies")).alias("uses"),
        )

    def _in_small_tasks(self, rows: DataFrame) -> DataFrame:
        """Repartition rows co-located with ``texts``, unless it already has enough partitions."""
        n_tasks = self.model.n_passages // _TASK_PASSAGES
        return (
            self._dealt(rows)
            if n_tasks > 1 and n_tasks > get_hash_partitioning(self.texts)[1]
            else rows
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        n_tasks = self.model.n_passages // _TASK_PASSAGES
        return rows.repartition(
            max(n_tasks, shuffle_partition_count(rows.sparkSession)), *PASSAGE_KEY
        )


def _assign_query_slots(queries: DataFrame, size: int) -> DataFrame | None:
    """Assign a zero-based ``slot`` to each ``query``.

    Return None if the queries are empty, too many, too large to broadcast or have a ``year`` column.
    """
    spark = queries.sparkSession
    # Each term row takes at least ROW_BYTES and grows by two 8-byte values per slot.
    pivoted_size = size * (1 + 16 * _FEW_QUERIES // ROW_BYTES)
    if "year" in queries.columns or pivoted_size > broadcast_limit(spark):
        return None
    query_keys = queries.select(
        struct(*queries.drop("query_text").columns).alias("query")
    )
    table = query_keys.distinct().limit(_FEW_QUERIES + 1).toArrow()
    if not 0 < len(table) <= _FEW_QUERIES:
        return None
    slot_ids = pa.array(range(len(table)), pa.int32())
    return spark.createDataFrame(table.append_column("slot", slot_ids))


def estimate_postings_size(queries: DataFrame) -> int:
    """Return an upper bound in bytes for a table with one row per token of each ``query_text``."""
    metadata_bytes = octet_length(to_json(struct(*queries.drop("query_text").columns)))
    row_bytes = (metadata_bytes + ROW_BYTES).cast("long")
    size = F.size(tokens("query_text")) * row_bytes + octet_length("query_text")
    return queries.agg(F.sum(size)).first()[0] or 0


def match_terms(
    passage_terms: DataFrame,
    query_terms: DataFrame,
    size: int | None,
    *conditions: Column,
) -> DataFrame:
    """Join passages and queries on ``term``. A query with a ``year`` matches only that year.

    ``size`` is an upper bound in bytes on the query side, which is broadcast if it fits. Otherwise
    each term's postings are split across partitions to limit skew.
    """
    if "year" not in query_terms.columns:
        passage_terms = passage_terms.drop("year")
    else:
        passage_terms = passage_terms.withColumnRenamed("year", "passage_year")
        conditions += (col("year").isNull() | (col("year") == col("passage_year")),)
    matched = look_up(
        passage_terms, query_terms, ["term"], passage_terms.columns, size=size
    )
    for condition in conditions:
        matched = matched.filter(condition)
    return matched


def cosine_join(
    passage_postings: DataFrame, query_postings: DataFrame, size: int | None = None
) -> DataFrame:
    """Compute a cosine similarity join between two sets of weighted postings.

    Return one row per query and passage with positive similarity, with ``score``, ``n_shared`` and
    the query's other columns. Only pairs that share a term are generated.
    """
    query_cols = [
        name
        for name in query_postings.columns
        if name not in ("term", "tf", "df", "weight", "norm")
    ]
    normalized_weight = try_divide("weight", "norm")
    matched = match_terms(
        passage_postings.select(
            *PASSAGE_KEY, "year", "term", normalized_weight.alias("passage_weight")
        ),
        query_postings.select(
            *query_cols, "term", normalized_weight.alias("query_weight")
        ),
        size,
    )
    scored = matched.groupBy(
        *(name for name in query_cols if name != "year"), *PASSAGE_KEY
    ).agg(
        F.sum(col("passage_weight") * col("query_weight")).alias("score"),
        count("*").cast("int").alias("n_shared"),
    )
    return scored.filter(col("score") > 0)
