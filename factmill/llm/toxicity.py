"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, smoothed
with a Dirichlet prior (Monroe et al. 2008). A single linear scan finds all maximal scoring segments
(Ruzzo and Tompa 1999). In clean text, segment scores follow an extreme-value distribution (Karlin
and Altschul 1990), which gives each passage a p-value adjusted for document length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from factmill.llm.corpus import (
    bounded_sample,
    broadcast_model,
    unpack_row,
    sanitized_text,
)
from factmill.llm.words import (
    TokenizedTexts,
    blocks,
    map_text_blocks,
    hash_ngrams,
    group_structs_by_text,
    lookup_indices,
    unique_counts,
)
from factmill.sources.storage import materialize

# Word prefixes of these lengths serve as stems, to catch unseen forms of a known toxic term.
_STEM_LENGTHS = (4, 5, 6)
# Each distinct word form in a text adds one to its stem's count, up to this cap per text.
_MAX_FORMS = 3
# Calibration scores each labelled text with a lexicon fitted on the other folds.
_NUM_FOLDS = 5
_DEDUP_SHINGLE_WORDS = 5
_LABEL_NOISE = 1e-3
_PREDICTION_SCHEMA = (
    "score double, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity classifier."""

    # Maximum number of labelled training documents, sampled by a hash of their ids.
    max_labelled: int = 30_000
    # The Dirichlet prior's pseudo-count per term, split between the classes in proportion to size.
    prior: float = 1.0
    # Terms below this threshold, or not statistically significant, get the background score.
    min_log_odds: float = 2.5
    # Maximum p-value for a passage to be reported.
    significance: float = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the discriminative terms, and a negative background score for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    ordinary: float

    def segments(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first and last word index, and score of each maximal segment."""
        score_table = np.append(self.log_odds, self.ordinary)
        term_scores = [
            score_table[lookup_indices(terms, self.terms)]
            for terms in _terms(words.vocabulary)
        ]
        scores = np.max(term_scores, axis=0)[words.codes]
        positive_indices = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(positive_indices, words.bounds)
        all_segments = []
        for text_idx in np.flatnonzero(np.diff(bounds)):
            positions = positive_indices[bounds[text_idx] : bounds[text_idx + 1]]
            text_segments = maximal_segments(
                positions.tolist(), scores[positions].tolist(), self.ordinary
            )
            all_segments += [(text_idx, *segment) for segment in text_segments]
        *index_columns, segment_scores = np.array(all_segments).reshape(-1, 4).T
        return *(column.astype(np.int64) for column in index_columns), segment_scores


@dataclass(frozen=True)
class NullDistribution:
    """The distribution of segment scores in clean text.

    A segment scoring at least ``s`` starts at a given word with probability
    ``rate * exp(-decay * (s - floor))``, so a document's maximum score has a Gumbel distribution.
    """

    floor: float
    rate: float
    decay: float
    significance: float

    def p_values(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        expected = n_words * self.rate * np.exp(-self.decay * (scores - self.floor))
        return np.maximum(-np.expm1(-expected), np.finfo(float).tiny)

    def evidence(
        self, text_indices: np.ndarray, p_values: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Sum ``-log(p)`` over each text's significant passages, or take the max if it has none."""
        surprisal = -np.log(p_values)
        max_surprisal = np.zeros(n_texts)
        np.maximum.at(max_surprisal, text_indices, surprisal)
        total_surprisal = np.bincount(
            text_indices, surprisal * (p_values <= self.significance), n_texts
        )
        return np.maximum(total_surprisal, max_surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a calibration curve from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit the model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

        Labels with a null in either column are dropped, and conflicting labels resolve to toxic.
        Exact and near duplicates count once. If either class is missing, the lexicon is empty and
        no text is classified as toxic.
        """
        sample = _labelled_sample(docs, labels, settings.max_labelled)
        *fold_lexicons, lexicon = _fit_fold_lexicons(sample, settings)
        held_out = sample.mapInArrow(
            lambda batches: _held_out_segments(batches, fold_lexicons),
            "toxic boolean, n_words long, scores array<double>",
        ).toArrow()
        is_toxic = held_out["toxic"].to_numpy()
        n_words = held_out["n_words"].to_numpy()
        segments = held_out["scores"].combine_chunks()
        text_indices = pc.list_parent_indices(segments).to_numpy()
        scores = segments.flatten().to_numpy()

        # A pseudo-observation keeps both estimates finite when clean texts have no segments.
        excess = np.append(scores[~is_toxic[text_indices]] - settings.min_log_odds, 1.0)
        rate = len(excess) / (n_words[~is_toxic].sum() + 1)
        null_dist = NullDistribution(
            settings.min_log_odds, rate, 1 / excess.mean(), settings.significance
        )
        evidence = null_dist.evidence(
            text_indices,
            null_dist.p_values(scores, n_words[text_indices]),
            len(is_toxic),
        )
        return cls(lexicon, null_dist, *_fit_gumbel_curve(evidence, is_toxic))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each document's toxicity probability as ``score``, and its significant ``passages``.

        A passage has a start and an exclusive end offset in code points, log-odds and a p-value.
        Texts are never truncated. Null and empty texts get no passages and the lowest score.
        Rows are scored independently, with one output row per input row.
        """
        model_broadcast = broadcast_model(docs, self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return map_text_blocks(texts, model_broadcast.value._judge)

        scored = docs.select(
            struct("*").alias("row"), predict_udf(sanitized_text()).alias("verdict")
        )
        return unpack_row(
            scored, score=col("verdict.score"), passages=col("verdict.passages")
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of_letters(texts)
        text_indices, first, last, scores = self.lexicon.segments(words)
        p_values = self.chance.p_values(scores, words.counts[text_indices])
        evidence = self.chance.evidence(text_indices, p_values, len(texts))
        is_significant = p_values <= self.chance.significance
        start, end = words.spans(first[is_significant], last[is_significant])
        fields = {
            "start": start,
            "end": end,
            "log_odds": scores[is_significant],
            "p_value": p_values[is_significant],
        }
        passages = group_structs_by_text(
            text_indices[is_significant], len(texts), **fields
        )
        score = _gumbel_cdf(self.intercept + self.slope * evidence)
        return pa.StructArray.from_arrays([score, passages], ["score", "passages"])


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and sum of each maximal scoring segment.

    The sequence has positive ``scores`` at ``positions`` and ``gap_score`` everywhere else.
    Runs in linear time.
    """
    # Each entry holds a segment's first and last position, the cumulative score at both ends, and
    # the index of the nearest earlier segment that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    end_sum, prev_position = 0.0, -1
    for last, score in zip(positions, scores):
        first, start_sum = last, end_sum + gap_score * (last - prev_position - 1)
        end_sum, prev_position, lower_idx = start_sum + score, last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            merge_idx = lower_idx
            first, _, start_sum, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, prefixed with that length."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        yield pc.binary_replace_slice(stems, 0, 0, f"{length}:")


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``text``, ``toxic`` and ``fold``.

    Exact and near duplicates are deduplicated within each class by shingle fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of_letters(texts)
        hashes_by_text = np.split(words.hashes(), words.bounds[1:])[:-1]
        shingles = (
            hash_ngrams(hashes, min(len(hashes), _DEDUP_SHINGLE_WORDS))
            for hashes in hashes_by_text
        )
        return pa.array(
            np.array([hashes.max(initial=0) for hashes in shingles], np.uint64).view(
                np.int64
            )
        )

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return map_text_blocks(texts, compute_fingerprints)

    deduped_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, max_rows, "doc_id"))
    sample = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy(fingerprint_udf("text").alias("family"), "toxic")
        .agg(F.min("text").alias("text"))
        .select(
            "text", "toxic", pmod(xxhash64("family"), lit(_NUM_FOLDS)).alias("fold")
        )
    )
    # Duplicate ids can fan out the join to more texts than there are labels, so cap it again.
    return bounded_sample(materialize(sample, "labelled"), max_rows, "text")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for each block of texts, by ``cell`` (2 * fold + toxic)."""
    for batch in batches:
        for block in blocks(batch["text"]):
            rows = batch[block]
            cells = 2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy(
                zero_copy_only=False
            )
            words = TokenizedTexts.of_letters(rows["text"])
            unique_pairs, _ = unique_counts(
                words.codes.astype(np.int64) * len(rows) + words.owners()
            )
            codes, text_indices = np.divmod(unique_pairs, len(rows))
            for terms in _terms(words.vocabulary):
                terms = terms.dictionary_encode()
                pairs = (
                    terms.indices.to_numpy()[codes] * np.int64(len(rows)) + text_indices
                )
                unique_pairs, n_forms = unique_counts(pairs)
                keys = (
                    unique_pairs // len(rows) * 2 * _NUM_FOLDS
                    + cells[unique_pairs % len(rows)]
                )
                keys, counts = unique_counts(
                    np.repeat(keys, np.minimum(n_forms, _MAX_FORMS))
                )
                term, cell = np.divmod(keys, 2 * _NUM_FOLDS)
                columns = [terms.dictionary.take(term).cast(pa.string()), cell, counts]
                yield pa.record_batch(columns, ["term", "cell", "n"])


def _fit_fold_lexicons(sample: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by a final lexicon on all folds."""
    cells = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]
    sums = (
        F.sum(when(col("cell") == i, col("n")).otherwise(0)) for i in range(len(cells))
    )
    counts = sample.mapInArrow(_document_counts, "term string, cell long, n long")
    counts = materialize(
        counts.groupBy("term").agg(*sums).toDF("term", *cells), "term-counts"
    )
    n_clean, n_toxic = (sum(map(col, cells[label::2])) for label in (0, 1))
    n_tested, *totals = counts.agg(
        count_if(n_clean + n_toxic > 1), *map(F.sum, cells)
    ).first()
    totals = np.array([total or 0 for total in totals]).reshape(_NUM_FOLDS, 2)

    # Only terms that recur and are overrepresented in toxic texts can be selected in any fold.
    odds = (totals[:, 1].sum() + 1) / (totals[:, 0].sum() + 1)
    is_candidate = (n_toxic > 1) & (
        n_toxic > n_clean * float(odds * math.exp(settings.min_log_odds / 2))
    )
    candidates = counts.filter(is_candidate).toArrow()
    terms = candidates["term"].combine_chunks()
    term_counts = np.stack([candidates[cell].to_numpy() for cell in cells]).reshape(
        _NUM_FOLDS, 2, len(terms)
    )
    return [
        _fit_lexicon(
            terms,
            term_counts[is_train].sum(axis=0),
            totals[is_train].sum(axis=0),
            n_tested,
            settings,
        )
        for is_train in (
            np.arange(_NUM_FOLDS) != fold for fold in range(_NUM_FOLDS + 1)
        )
    ]


def _fit_lexicon(
    terms: pa.Array,
    counts: np.ndarray,
    totals: np.ndarray,
    n_tested: int,
    settings: ToxicitySettings,
) -> Lexicon:
    """Fit a lexicon from per-term ``counts`` and all-term ``totals``, ordered (clean, toxic)."""
    class_priors = ((totals + 1) / (totals + 1).sum())[:, None]
    smoothed_counts = counts + settings.prior * class_priors
    smoothed_totals = totals[:, None] + settings.prior * class_priors * (n_tested + 2)
    clean_logits, toxic_logits = np.log(
        smoothed_counts / (smoothed_totals - smoothed_counts)
    )
    # Likelihood-ratio test of each term's class distribution, corrected for multiple testing.
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    llr = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    is_selected = (toxic_logits - clean_logits >= settings.min_log_odds) & (
        llr >= math.log(n_tested + 2)
    )

    background = np.log1p(-counts[:, is_selected].sum(axis=1) / smoothed_totals[:, 0])
    return Lexicon(
        terms.filter(is_selected),
        (toxic_logits - clean_logits)[is_selected],
        background[1] - background[0],
    )


def _held_out_segments(
    batches: Iterator[pa.RecordBatch], fold_lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(fold_lexicons):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            for block in blocks(rows["text"]):
                words = TokenizedTexts.of_letters(rows["text"][block])
                text_indices, _, _, scores = lexicon.segments(words)
                bounds = np.searchsorted(
                    text_indices, np.arange(len(words.bounds))
                ).astype(np.int32)
                scores = pa.ListArray.from_arrays(bounds, scores)
                columns = [rows["toxic"][block], words.counts, scores]
                yield pa.record_batch(columns, ["toxic", "n_words", "scores"])


def _gumbel_cdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.exp(-x))


def _fit_gumbel_curve(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Grid-search the maximum-likelihood intercept and slope. Zero evidence scores at most 0.5."""
    bins, bin_indices = np.unique(np.log1p(evidence).round(2), return_inverse=True)
    n_toxic, n_clean = (
        np.bincount(bin_indices, mask, len(bins)) for mask in (is_toxic, ~is_toxic)
    )
    intercepts = -np.log(-np.log(np.geomspace(_LABEL_NOISE, 0.5, 40)))
    slopes = np.geomspace(0.002, 1.0, 60)
    probs = _gumbel_cdf(intercepts[:, None, None] + slopes[:, None] * np.expm1(bins))
    probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * probs
    log_likelihood = np.log(probs) @ n_toxic + np.log1p(-probs) @ n_clean
    intercept_idx, slope_idx = np.unravel_index(
        log_likelihood.argmax(), log_likelihood.shape
    )
    return float(intercepts[intercept_idx]), float(slopes[slope_idx])
