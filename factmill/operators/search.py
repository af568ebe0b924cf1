"""Corpus-wide passage search.

A searches DataFrame has ``search_id``, ``query_text``, ``top_k`` and ``year``. The year only
filters the candidates: term statistics always come from the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from factmill.functions.measures import SCORE_DECIMALS, to_fixed_point
from factmill.functions.text import tokens
from factmill.operators.index import (
    PassageIndex,
    cosine_join,
    match_terms,
    estimate_postings_size,
)
from factmill.operators.index_layout import (
    MAX_PAGE_VALUES,
    IndexLayout,
    posting_block_id,
    pushdown_isin,
)
from factmill.operators.ranking import score_ordering, top_k
from factmill.operators.similarity import nearest
from factmill.operators.sizing import (
    ROW_BYTES,
    broadcast_if_small,
    broadcast_limit,
    inline_if_small,
    estimate_size_bytes,
    partition_by,
)
from factmill.operators.skew import look_up
from factmill.operators.terms import postings, vectors, with_norm
from factmill.operators.tiles import Side
from factmill.settings import DEFAULT_TOP_K
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import materialize

_SEARCH_KEY = ["search_id"]
_HIT_COLUMNS = ["search_id", "rank", *PASSAGE_KEY, "score"]
_SEARCH_PASSAGE_KEY = ["search_id", "top_k", *PASSAGE_KEY]
_LONG_QUERY_BLOCK = 1024
_LONG_LIST = 4
# Scores tie if they are equal after rounding, so the pruning threshold is lowered by this margin.
_TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class _ActiveSearches:
    """Searches that request at least one hit, with their count and maximum ``top_k``."""

    rows: DataFrame
    count: int
    max_k: int

    @classmethod
    def of(cls, searches: DataFrame) -> _ActiveSearches:
        rows = searches.fillna({"top_k": DEFAULT_TOP_K}).filter(col("top_k") >= 1)
        count, max_k = rows.agg(F.count("*"), F.max("top_k")).first()
        return cls(rows, count, max_k or 1)

    def best(self, scores: DataFrame) -> DataFrame:
        return top_k(
            scores, _SEARCH_KEY, score_ordering(*PASSAGE_KEY), self.max_k, col("top_k")
        ).select(*_HIT_COLUMNS)


def cosine_search(index: PassageIndex, searches: DataFrame) -> DataFrame:
    """Return the ``top_k`` passages for each search by cosine similarity."""
    active_searches = _ActiveSearches.of(searches)
    return active_searches.best(index.scores(active_searches.rows, _SEARCH_KEY))


def long_query_search(index: PassageIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar passages for passage-length queries.

    Long queries share common terms with nearly every passage, so a join on term would emit and
    aggregate several rows per passage. Block matrix multiplication is used instead, and only the
    top ``k`` of each block are shuffled. If the queries are too large to broadcast, that would
    replicate the corpus for every query block, so this falls back to ``pruned_search``.
    """
    if estimate_postings_size(queries) > broadcast_limit(queries.sparkSession):
        search_cols = {"year": lit(None).cast("int"), "top_k": lit(k)}
        return pruned_search(index, queries.withColumns(search_cols))
    query_texts = partition_by(queries.select("search_id", "query_text"), "search_id")
    query_vectors = vectors(index.vectorize(query_texts, _SEARCH_KEY), _SEARCH_KEY)
    passage_vectors = vectors(index.postings, PASSAGE_KEY)
    row_count_proxy = queries.sparkSession.range(index.model.n_passages)
    hits = nearest(
        Side(
            query_vectors.withColumn("top_k", lit(k)),
            _SEARCH_KEY,
            _LONG_QUERY_BLOCK,
            census=queries,
        ),
        Side(passage_vectors, PASSAGE_KEY, _LONG_QUERY_BLOCK, row_count_proxy),
        group=[],
        max_k=k,
    )
    return hits.select(*_HIT_COLUMNS)


def bm25_search(
    passages: DataFrame, searches: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the ``top_k`` passages for each search by Okapi BM25.

    BM25 needs no vector norm, so only the query terms are counted, in a single pass.
    """
    active_searches = _ActiveSearches.of(searches)
    size = estimate_postings_size(active_searches.rows)
    query_terms = postings(active_searches.rows, "query_text").drop("tf")

    # Every passage also gets the sentinel term '', whose rows give the passage count and mean length.
    terms_to_count = query_terms.select("term").union(
        passages.sparkSession.range(1).select(lit(""))
    )
    term_counts = materialize(
        passages.select(*PASSAGE_KEY, "year", tokens("text").alias("tokens"))
        .select(*PASSAGE_KEY, "year", F.size("tokens").alias("length"), "tokens")
        .select(
            *PASSAGE_KEY,
            "year",
            "length",
            explode(array_append("tokens", "")).alias("term"),
        )
        .join(broadcast_if_small(terms_to_count, size), "term", "left_semi")
        .groupBy(*PASSAGE_KEY, "year", "length", "term")
        .agg(F.count("*").alias("tf")),
        "bm25-counts",
    )
    n_passages, mean_length = (
        term_counts.filter(col("term") == "").agg(F.count("*"), avg("length")).first()
    )

    doc_freq, tf = F.count("*"), col("tf")
    idf = term_counts.groupBy("term").agg(
        log(1 + (n_passages - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    saturation = (
        (k1 + 1) * tf / (tf + k1 * (1 - b + b * col("length") / (mean_length or 1.0)))
    )
    scores = (
        match_terms(term_counts, query_terms.join(idf, "term"), size)
        .groupBy("search_id", "top_k", *PASSAGE_KEY)
        .agg(F.sum(col("rarity") * saturation).alias("score"))
    )
    return active_searches.best(scores)


def phrase_search(passages: DataFrame, searches: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning ``n_matches`` and ``first_pos`` per search and passage.

    Joining on bigrams produces far fewer rows than joining on single terms. A phrase matches
    wherever all of its bigrams imply the same start position.
    """

    def explode_bigrams(
        df: DataFrame, text_col: str, position_col: str, next_term_col: str
    ) -> DataFrame:
        return (
            df.withColumn("tokens", tokens(text_col))
            .select("*", posexplode_outer("tokens").alias(position_col, "term"))
            .withColumn(next_term_col, get("tokens", col(position_col) + 1))
        )

    # A single-term phrase is one bigram whose null second term acts as a wildcard.
    phrase_bigrams = (
        explode_bigrams(searches, "query_text", "offset", "wanted")
        .withColumn("n_pairs", greatest(F.size("tokens") - 1, lit(1)))
        .filter(col("offset") < col("n_pairs"))
        .select("search_id", "year", "n_pairs", "offset", "term", "wanted")
    )
    passage_bigrams = explode_bigrams(passages, "text", "position", "next").select(
        *PASSAGE_KEY, "year", "position", "term", "next"
    )
    next_term_matches = col("wanted").isNull() | (col("wanted") == col("next"))
    start = (col("position") - col("offset")).alias("start")
    return (
        match_terms(
            passage_bigrams,
            phrase_bigrams,
            2 * estimate_postings_size(searches),
            next_term_matches,
        )
        .groupBy("search_id", *PASSAGE_KEY, "n_pairs", start)
        .count()
        .filter(col("count") == col("n_pairs"))
        .groupBy("search_id", *PASSAGE_KEY)
        .agg(
            F.count("*").cast("int").alias("n_matches"),
            F.min("start").alias("first_pos"),
        )
    )


def feedback_search(
    index: PassageIndex,
    searches: DataFrame,
    n_expansions: int = 2,
    feedback_passages: int = 3,
    feedback_weight: float = 0.75,
    max_terms: int = 20,
) -> DataFrame:
    """Run cosine search after expanding each query with Rocchio pseudo-relevance feedback.

    The index is scanned several times, so it should be persisted to storage first.
    """
    active_searches = _ActiveSearches.of(searches)
    query_texts = active_searches.rows.select("search_id", "query_text")
    unit_weight = try_divide("weight", "norm")
    original_terms = index.vectorize(query_texts, _SEARCH_KEY).filter(col("norm") > 0)
    original_terms = original_terms.select(
        "search_id", "term", unit_weight.alias("weight")
    )
    original_terms = materialize(original_terms, "queries")
    search_params = broadcast_if_small(
        active_searches.rows.drop("query_text"), active_searches.count * ROW_BYTES
    )

    def score_passages(query_terms: DataFrame) -> DataFrame:
        weighted_terms = with_norm(query_terms, _SEARCH_KEY).join(
            search_params, _SEARCH_KEY
        )
        return cosine_join(
            index.postings, weighted_terms, estimate_size_bytes(query_terms)
        )

    def expand_queries(query_terms: DataFrame) -> DataFrame:
        passage_weight = feedback_weight / F.count("*").over(
            Window.partitionBy("search_id")
        )
        top_hits = top_k(
            score_passages(query_terms),
            _SEARCH_KEY,
            score_ordering(*PASSAGE_KEY),
            feedback_passages,
        )
        top_hits = top_hits.select(
            "search_id", *PASSAGE_KEY, passage_weight.alias("pull")
        )
        top_hits = broadcast_if_small(
            top_hits, active_searches.count * feedback_passages * ROW_BYTES
        )
        feedback_terms = index.postings.join(top_hits, PASSAGE_KEY).select(
            "search_id", "term", unit_weight * col("pull")
        )
        combined_terms = (
            original_terms.union(feedback_terms)
            .groupBy("search_id", "term")
            .agg(F.sum("weight").alias("weight"))
        )
        top_terms = top_k(
            combined_terms,
            _SEARCH_KEY,
            [to_fixed_point("weight", 9).desc(), "term"],
            max_terms,
        )
        return materialize(top_terms.drop("rank"), "expanded-queries")

    query_terms = original_terms
    for _ in range(n_expansions):
        query_terms = expand_queries(query_terms)
    return active_searches.best(score_passages(query_terms))


def pruned_search(index: PassageIndex, searches: DataFrame) -> DataFrame:
    """Run cosine search, pruning passages that cannot reach a search's top k.

    Implements MaxScore (Turtle and Flood 1995). Each term's highest-impact postings give an upper
    bound on its score contribution (``ceiling``) and a lower bound on the k-th best score, which is
    the pruning threshold (``floor``). Common terms whose upper bounds sum to less than the threshold
    are *non-essential* (``is_light``). They generate no candidates and are looked up only for
    passages that match an essential term. The bounds are safe, so no hit is lost. An index with
    stored bounds avoids reading most postings of the non-essential terms.
    """
    active_searches = _ActiveSearches.of(searches)
    size = estimate_postings_size(active_searches.rows)
    query_terms = index.vectorize(active_searches.rows, _SEARCH_KEY).withColumn(
        "gain", try_divide("weight", "norm")
    )
    query_terms = query_terms.filter(col("gain") > 0).select(
        *_SEARCH_KEY, "year", "top_k", "term", "df", "gain"
    )
    score_fn = _max_scores if index.bounds is None else _block_max_scores
    return active_searches.best(score_fn(index, active_searches, query_terms, size))


def _max_scores(
    index: PassageIndex, wanted: _ActiveSearches, asked: DataFrame, size: int
) -> DataFrame:
    """Score the top-k candidates, pruning with bounds computed from the query terms' postings."""
    impacts = _impacts(index.relevant(wanted.rows, size))
    if not index.n_shards:
        impacts = materialize(impacts, "impacts")
    bounded_terms = inline_if_small(
        _with_bounds(asked, impacts, xxhash64(*PASSAGE_KEY), wanted.max_k, size)
    )
    # Partition by passage once, so candidates are selected, fully scored and ranked in one stage.
    impacts = partition_by(impacts, *PASSAGE_KEY)
    candidates = _candidate_passages(
        impacts, bounded_terms.filter("NOT is_light"), size
    ).select(*_SEARCH_PASSAGE_KEY)
    query_weights = bounded_terms.select("search_id", "term", "gain")
    return (
        look_up(
            candidates.join(impacts, PASSAGE_KEY),
            query_weights,
            ["search_id", "term"],
            PASSAGE_KEY,
            size=size,
        )
        .groupBy(*_SEARCH_PASSAGE_KEY)
        .agg(F.sum(_term_contribution()).alias("score"))
    )


def _block_max_scores(
    index: PassageIndex, wanted: _ActiveSearches, asked: DataFrame, size: int
) -> DataFrame:
    """Score the top-k candidates, pruning with the index's block-max bounds (Ding and Suel 2011).

    The bounds identify the non-essential terms before any posting is read. The essential terms'
    postings yield the candidates and a tighter threshold. A candidate is kept if its partial score
    plus its blocks' bounds for the non-essential terms reaches that threshold. Non-essential
    postings are fetched only for the few remaining candidates.
    """
    layout = IndexLayout(index.n_shards)
    bounds = layout.narrowed(index.bounds, asked)
    bounded_terms = inline_if_small(
        _with_bounds(asked, bounds, col("block"), wanted.max_k, size)
    )
    essential_terms = bounded_terms.filter("NOT is_light")
    nonessential_terms = bounded_terms.filter("is_light")

    impacts = _impacts(layout.narrowed(index.postings, essential_terms), "slot")
    candidates = materialize(
        _candidate_passages(impacts, essential_terms, size, "slot"), "contenders"
    )
    top_candidates = top_k(candidates, _SEARCH_KEY, [desc("so_far")], wanted.max_k)
    kth_scores = top_candidates.filter(col("rank") == col("top_k")).select(
        *_SEARCH_KEY, "so_far"
    )
    kth_scores = kth_scores.toDF(*_SEARCH_KEY, "last")
    candidates = (
        look_up(
            candidates,
            kth_scores,
            _SEARCH_KEY,
            PASSAGE_KEY,
            "left",
            wanted.count * ROW_BYTES,
        )
        .withColumn("floor", greatest("floor", col("last") - _TIE_MARGIN))
        .filter(col("so_far") + col("light_reach") >= col("floor"))
    )

    # Block ids encode the year. Bounds are unique per term and block, so this join has no hot keys.
    query_weights = nonessential_terms.select(*_SEARCH_KEY, "term", "df", "gain")
    upper_bounds = layout.narrowed(index.bounds, nonessential_terms).select(
        "term", "block", "impact"
    )
    final_candidates = (
        look_up(candidates, query_weights, _SEARCH_KEY, PASSAGE_KEY, "left", size)
        .withColumn("block", posting_block_id(col("df")))
        .join(upper_bounds, ["term", "block"], "left")
        .groupBy(*_SEARCH_PASSAGE_KEY, "slot", "so_far", "floor")
        .agg(coalesce(F.sum(_term_contribution()), lit(0.0)).alias("reach"))
        .filter(col("so_far") + col("reach") >= col("floor"))
    )
    final_candidates = materialize(final_candidates, "finalists")

    partially_scored = final_candidates.filter("reach > 0")
    fetched = layout.narrowed(index.postings, nonessential_terms)
    slots = [
        row.slot for row in partially_scored.select("slot").take(MAX_PAGE_VALUES + 1)
    ]
    if len(slots) <= MAX_PAGE_VALUES:
        fetched = fetched.filter(pushdown_isin("slot", set(slots)))
    fetched = _impacts(fetched).join(
        broadcast_if_small(partially_scored.select(*_SEARCH_PASSAGE_KEY)), PASSAGE_KEY
    )
    contributions = look_up(
        fetched, query_weights, [*_SEARCH_KEY, "term"], PASSAGE_KEY, size=size
    ).select(*_SEARCH_PASSAGE_KEY, _term_contribution())
    contributions = final_candidates.select(*_SEARCH_PASSAGE_KEY, "so_far").union(
        contributions
    )
    return contributions.groupBy(*_SEARCH_PASSAGE_KEY).agg(
        F.sum("so_far").alias("score")
    )


def _impacts(postings: DataFrame, *kept: str) -> DataFrame:
    impacts = postings.withColumn("impact", try_divide("weight", "norm"))
    return impacts.filter(col("impact") > 0).select(
        *PASSAGE_KEY, *kept, "year", "term", "impact"
    )


def _term_contribution() -> Column:
    """Return a term's contribution to the cosine score."""
    return col("impact") * col("gain")


def _with_bounds(
    asked: DataFrame, impacts: DataFrame, bucket_key: Column, max_k: int, size: int
) -> DataFrame:
    """Return the matched query terms with ``is_light`` and their search's ``floor`` and ``light_reach``.

    For each term, ``impacts`` must hold at most one row per passage and include its maximum impact.
    """
    # Per-bucket maxima approximate the top postings without a sort.
    bucket = pmod(bucket_key, lit(2 * max_k)).alias("lot")
    max_impacts = impacts.groupBy("term", "year", bucket).agg(
        F.max("impact").alias("impact")
    )
    contributions = sort_array(collect_list(_term_contribution()), asc=False)
    search_window = Window.partitionBy("search_id")
    # A posting list not much longer than the search's shortest is cheaper to scan than to probe.
    is_long_list = col("df") > _LONG_LIST * F.min("df").over(search_window)
    nonessential_bound = F.max(when(col("is_light"), col("reach"))).over(search_window)
    return (
        match_terms(max_impacts, asked, size)
        .repartition("search_id")
        .groupBy(*asked.columns)
        .agg(
            F.max(_term_contribution()).alias("ceiling"),
            get(contributions, col("top_k") - 1).alias("last"),
        )
        .withColumn(
            "floor", coalesce(F.max("last").over(search_window), lit(0.0)) - _TIE_MARGIN
        )
        .withColumn(
            "ceiling", when(is_long_list, col("ceiling")).otherwise(float("inf"))
        )
        .withColumn(
            "reach", F.sum("ceiling").over(search_window.orderBy("ceiling", "term"))
        )
        .withColumn("is_light", col("reach") < col("floor"))
        .withColumn("light_reach", coalesce(nonessential_bound, lit(0.0)))
        .drop("ceiling", "last", "reach")
    )


def _candidate_passages(
    impacts: DataFrame, leading: DataFrame, size: int, *kept: str
) -> DataFrame:
    """Return passages whose partial score ``so_far`` could reach ``floor`` with non-essential terms."""
    return (
        match_terms(impacts, leading, 2 * size)
        .groupBy(*_SEARCH_PASSAGE_KEY, *kept, "floor", "light_reach")
        .agg(F.sum(_term_contribution()).alias("so_far"))
        .filter(col("so_far") + col("light_reach") >= col("floor"))
    )
