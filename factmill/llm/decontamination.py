"""Detect benchmark contamination in training documents, including edited or reworded items.

Uses seed-and-extend, as in biological sequence search. Rare word n-grams (seeds) match items to
candidate passages in the corpus, and a word-level Smith-Waterman alignment scores each pair. A seed
starts at every word of an item and is extended until it is rare, so items made of common words are
covered equally well. The seed index is sent to the tasks that scan the documents, so a frequently
leaked item causes no skew. Seeds are kept regardless of how many items contain them; those items
reuse cached alignment results for the words they have in common.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    octet_length,
    sort_array,
)

from factmill.llm.corpus import (
    MemoryMappedModel,
    broadcast_batches,
    row_key,
    broadcast_model,
    unpack_row,
    sanitized_text,
    join_doc_attributes,
)
from factmill.llm.words import (
    TokenizedTexts,
    blocks,
    map_text_blocks,
    extend_ngram_hashes,
    hash_ngrams,
    group_structs_by_text,
    lookup_indices,
    ranges,
)
from factmill.operators.sizing import ROW_BYTES
from factmill.sources.storage import materialize, create_scratch_dir
from factmill.sources.task_files import TaskFolder

_LOG = logging.getLogger(__name__)
# Per-word alignment scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# Approximate upper bound on index bytes per byte of item text.
_INDEX_GROWTH = 8
# Average number of words per alignment chunk, and approximate size of the chunk cache in bytes.
_RUN_WORDS, _KEPT_BYTES = 8, 64 << 20
# Number of seed hits (text position, item position) that a task buffers before merging them.
_HITS_AT_ONCE = 1 << 19
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, similarity: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for seed selection and leak detection."""

    # Minimum seed length in words.
    seed_words: int = 3
    # An n-gram is rare if its probability under the corpus unigram model is at most this. Its
    # observed frequency is unsuitable, since that is highest for the most frequently leaked items.
    max_seed_chance: float = 1e-7
    # A leak must reach this fraction of the item's exact-match score, or the score of
    # ``sure_words`` matching words, and never less than the score of ``min_words`` matching words.
    # An item shorter than ``min_words`` must match in full and be rare as a whole.
    min_similarity: float = 0.5
    sure_words: int = 20
    min_words: int = 6


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``leaks`` column with the best-aligned passage for each item found in a document.

    ``items`` has ``item_id`` and ``text`` columns. Each leak has the item's id, a ``similarity``
    (1 for a verbatim copy), and ``start`` and exclusive ``end`` offsets in code points. Ties go to
    the first passage. Case, punctuation and whitespace are ignored. Every verbatim excerpt long
    enough to be a leak is found. Only items reported by ``find_unsearchable_items`` are skipped.

    Texts are never truncated. Null or empty documents and items match nothing. Items are
    deduplicated, a text with several ids is reported once per id, and ``item_id`` may be null.
    Documents are searched independently, so there is one output row per input row.

    The corpus is scanned twice and not shuffled. If the items exceed one broadcast, the index is
    split into shards that tasks memory-map from shared storage. Only if tasks cannot access that
    storage is the corpus scanned once per shard and joined to its leaks.
    """
    item_batches = _batch_items(items)
    spark = docs.sparkSession
    first = next(item_batches)
    second = next(item_batches, None)
    if second is None:
        index_bc = broadcast_model(
            docs, _build_seed_index(first, _unit_weight_texts(docs), settings)
        )
        return docs.withColumn("leaks", _detect_leaks(lambda: [index_bc.value]))

    counts_df = _word_counts(docs)
    indexes = (
        _build_seed_index(batch, counts_df, settings)
        for batch in chain([first, second], item_batches)
    )
    if folder := TaskFolder.of(spark, create_scratch_dir(spark, "seeds")):
        mmap_indexes = [MemoryMappedModel.of(index, folder) for index in indexes]
        return docs.withColumn(
            "leaks", _detect_leaks(lambda: [index.open() for index in mmap_indexes])
        )

    shard_dfs = []
    for index_bc in (broadcast_model(docs, index) for index in indexes):
        leak = explode_outer(_detect_leaks(lambda: [index_bc.value])).alias("leak")
        shard_dfs.append(
            materialize(docs.select(row_key().alias("key"), leak).dropna(), "leaks")
        )
    leaks_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy("key")
        .agg(collect_set("leak").alias("leaks"))
    )
    return unpack_row(
        join_doc_attributes(docs, leaks_df),
        leaks=sort_array(coalesce("leaks", array())),
    )


def find_unsearchable_items(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the ``item_id`` of each item that is skipped because it could match by chance.

    These items are shorter than a seed, or shorter than ``min_words`` and not rare in ``docs``.
    """
    shard_dfs, counts_df = [], _word_counts(docs)
    for batch in _batch_items(items):
        ids = pa.table(
            {"item_id": _build_seed_index(batch, counts_df, settings).unsearchable}
        )
        shard_dfs.append(
            materialize(docs.sparkSession.createDataFrame(ids), "unsearchable")
        )
    return reduce(DataFrame.union, shard_dfs)


def align(
    item: np.ndarray, passage: np.ndarray, advance_fn: Callable | None = None
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last positions in ``passage``.

    Pass the same memoized ``_advance`` as ``advance_fn`` to reuse work across alignments.
    """
    advance_fn = advance_fn or _advance
    score, item_end, last = _best_cell(item, passage, advance_fn)
    _, _, reverse_offset = _best_cell(item[item_end::-1], passage[last::-1], advance_fn)
    return score, last - reverse_offset, last


def _best_cell(
    item: np.ndarray, passage: np.ndarray, advance_fn: Callable
) -> tuple[int, int, int]:
    """Return the maximum score in the Smith-Waterman matrix and its item and passage positions.

    Rows are computed in content-defined chunks, so items split shared text at the same boundaries.
    The effect of earlier mismatches decays quickly, so those chunks also start from the same rows.
    """
    item = item.astype(np.uint64)
    columns = passage.astype(np.uint64).tobytes()
    row = np.zeros(len(passage) + 1, np.int64).tobytes()
    best = (0, 0, 0)
    split_points = np.flatnonzero(item[:-1] % _RUN_WORDS == 0) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(item)]):
        row, (score, row_offset, end) = advance_fn(
            columns, row, item[start:stop].tobytes()
        )
        if score > best[0]:
            best = (score, start + row_offset, end)
    return best


def _advance(
    columns: bytes, above: bytes, run: bytes
) -> tuple[bytes, tuple[int, int, int]]:
    """Advance from row ``above`` over the words in ``run``; return the last row and best cell."""
    passage = np.frombuffer(columns, np.uint64)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.frombuffer(above, np.int64).copy()
    best = (0, 0, 0)
    for row_offset, word in enumerate(np.frombuffer(run, np.uint64)):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so one cumulative maximum handles all horizontal gaps.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := int(row.argmax())] > best[0]:
            best = (int(row[end]), row_offset, end - 1)
    return row.tobytes(), best


def _batch_items(items: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and split them into batches whose indexes each fit in a broadcast."""
    distinct_df = items.select(
        sanitized_text().alias("text"), col("item_id").cast("long")
    ).distinct()
    estimated_bytes = octet_length("text").cast("long") * _INDEX_GROWTH + ROW_BYTES
    return broadcast_batches(distinct_df, estimated_bytes)


def _build_seed_index(
    items: pa.Table, texts: DataFrame, settings: LeakSettings
) -> _SeedIndex:
    by_text = items.group_by("text", use_threads=False).aggregate([("item_id", "list")])
    words = TokenizedTexts.of_letters(by_text["text"].combine_chunks())
    log_probs = _unigram_log_probs(texts, words.vocabulary)
    index = _SeedIndex(
        by_text["item_id_list"].combine_chunks(), words, log_probs, settings
    )
    if len(index.unsearchable):
        _LOG.warning(
            "%d items are too short and common to be sought", len(index.unsearchable)
        )
    return index


def _detect_leaks(load_indexes: Callable[[], list[_SeedIndex]]) -> Column:
    """Build a column of leaks per document. Tasks get their seed indexes from ``load_indexes``."""

    @arrow_udf(_LEAKS_SCHEMA)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = partial(_search, load_indexes())
        for texts in batches:
            yield map_text_blocks(texts, search)

    return sort_array(leaks(sanitized_text()))


def _search(indexes: list[_SeedIndex], texts: pa.Array) -> pa.Array:
    """Return a list of leaks for each text."""
    words = TokenizedTexts.of_letters(texts)
    hashes = words.hashes()
    matches = pa.concat_batches(
        [index.leaks(words, hashes) for index in indexes]
    ).sort_by("text")
    text_indices, *fields = matches.columns
    return group_structs_by_text(
        text_indices.to_numpy(),
        len(texts),
        **dict(zip(matches.schema.names[1:], fields)),
    )


def _unit_weight_texts(docs: DataFrame) -> DataFrame:
    return docs.select(sanitized_text().alias("text"), lit(1).alias("n"))


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct corpus word, with the word in ``text`` and its count in ``n``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words = TokenizedTexts.of_letters(batch["text"][block])
                vocabulary = words.vocabulary.cast(pa.string())
                yield pa.record_batch(
                    {"text": vocabulary, "n": np.bincount(words.codes)}
                )

    grouped_counts = (
        _unit_weight_texts(docs)
        .mapInArrow(count_words, "text string, n long")
        .groupBy("text")
    )
    return materialize(grouped_counts.agg(F.sum("n").alias("n")), "word-counts")


def _unigram_log_probs(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the unigram log probability of each vocabulary word, with add-one smoothing.

    Each ``text`` is weighted by ``n``.
    """
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last slot counts all out-of-vocabulary words.
        counts = np.zeros(len(vocabulary_bc.value) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                words = TokenizedTexts.of_letters(batch["text"][block])
                vocab_indices = lookup_indices(words.vocabulary, vocabulary_bc.value)
                weights = np.repeat(batch["n"][block].to_numpy(), words.counts)
                np.add.at(
                    counts,
                    vocab_indices,
                    np.bincount(words.codes, weights).astype(np.int64),
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch([nonzero, counts[nonzero]], ["word", "n"])

    totals = (
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    counts = np.ones(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(counts / counts.sum())[:-1]


class _SeedIndex:
    """Inverted index from seeds to their positions in a batch of items, plus the items' words.

    Each item here is a distinct text with a list of ``ids``.
    """

    def __init__(
        self,
        ids: pa.ListArray,
        words: TokenizedTexts,
        log_probs: np.ndarray,
        settings: LeakSettings,
    ) -> None:
        self._ids, self._n = ids, settings.seed_words
        self._words = words.hashes()
        self._bounds = words.bounds
        required_words = np.minimum(
            settings.min_similarity * words.counts, settings.sure_words
        )
        required_words = np.minimum(
            np.maximum(required_words, settings.min_words), words.counts
        )
        self._needed = MATCH * required_words

        positions, ngrams, prefixes = _choose_seeds(
            words, log_probs, np.ceil(required_words), settings
        )
        order = np.argsort(ngrams)
        self._items = words.owners()[positions[order]].astype(np.int32)
        self._places = (positions[order] - words.bounds[self._items]).astype(np.int32)
        # Hashes of all seeds and seed prefixes, and the start offset of each one's posting list.
        self._seeds = np.union1d(ngrams, prefixes)
        self._opens_longer = np.isin(self._seeds, prefixes)
        self._starts = np.append(
            np.searchsorted(ngrams[order], self._seeds), len(order)
        )
        self.unsearchable = ids.filter(
            np.bincount(self._items, minlength=len(ids)) == 0
        ).flatten()

    def leaks(self, words: TokenizedTexts, hashes: np.ndarray) -> pa.RecordBatch:
        """Find the leaks in tokenized texts. The ``text`` column is the index of the source text."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        alignment_cache: dict[tuple[bytes, bytes], list[tuple[int, ...]]] = {}
        for text_idx, start, end, item_indices in self._passages(hashes, words.bounds):
            passage = hashes[start:end]
            # Cache by content so that duplicate documents are aligned only once.
            cache_key = (
                xxhash.xxh3_128_digest(item_indices),
                xxhash.xxh3_128_digest(passage),
            )
            if cache_key not in alignment_cache:
                alignment_cache[cache_key] = list(self._leaks_in(passage, item_indices))
            for item_idx, score, first, last in alignment_cache[cache_key]:
                if score > best.get((text_idx, item_idx), (0,))[0]:
                    best[text_idx, item_idx] = (score, start + first, start + last)

        matches = np.array(
            [(*pair, *leak) for pair, leak in sorted(best.items())], np.int64
        )
        matches = matches.reshape(-1, 5)
        ids = self._ids.take(matches[:, 1])
        text_indices, item_indices, scores, first, last = matches.repeat(
            ids.value_lengths().to_numpy(), 0
        ).T
        start, end = words.spans(first, last)
        similarity = scores / (MATCH * np.diff(self._bounds)[item_indices])
        fields = {
            "text": text_indices,
            "item_id": ids.flatten(),
            "similarity": similarity,
        }
        return pa.record_batch(fields | {"start": start, "end": end})

    def _leaks_in(
        self, passage: np.ndarray, item_indices: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (item index, score, first word, last word) for each candidate in the passage."""
        advance_fn = lru_cache(_KEPT_BYTES // (3 * passage.nbytes + 512))(_advance)
        for item_idx in item_indices.tolist():
            item_words = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            if _best_cell(item_words, passage, advance_fn)[0] >= self._needed[item_idx]:
                yield item_idx, *align(item_words, passage, advance_fn)

    def _passages(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (text index, start, end, candidate items) for each word window around seed hits."""
        positions, seeds = self._seeds_in(hashes, bounds)
        hit_offsets = np.searchsorted(positions, bounds)
        for text_idx in np.flatnonzero(np.diff(hit_offsets)).tolist():
            hits, (first, stop) = (
                slice(*hit_offsets[text_idx : text_idx + 2]),
                bounds[text_idx : text_idx + 2].tolist(),
            )
            items_by_window: dict[tuple[int, int], list[int]] = {}
            for item_idx, start, end in self._stretches(
                positions[hits] - first, seeds[hits], stop - first
            ):
                items_by_window.setdefault((start, end), []).append(item_idx)
            for (start, end), item_indices in sorted(items_by_window.items()):
                yield text_idx, first + start, first + end, np.array(item_indices)

    def _seeds_in(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the word positions and seed indices of all seed hits, sorted by position."""
        seeds = lookup_indices(hash_ngrams(hashes, self._n), self._seeds)
        positions = np.flatnonzero(seeds >= 0)
        hits = [np.zeros((2, 0), np.int64)]
        seeds = seeds[positions]
        length = self._n
        while len(positions):
            remaining = bounds[np.searchsorted(bounds, positions, "right")] - positions
            has_postings = self._starts[seeds + 1] > self._starts[seeds]
            hits.append(
                np.stack([positions, seeds])[:, has_postings & (remaining >= length)]
            )
            can_extend = self._opens_longer[seeds] & (remaining > length)
            extended = extend_ngram_hashes(
                self._seeds[seeds[can_extend]], hashes[positions[can_extend] + length]
            )
            seeds = np.searchsorted(self._seeds[:-1], extended)
            is_indexed = self._seeds[seeds] == extended
            positions = positions[can_extend][is_indexed]
            seeds = seeds[is_indexed]
            length = length + 1
        hits = np.hstack(hits)
        return hits[:, np.argsort(hits[0], kind="stable")]

    def _stretches(
        self, positions: np.ndarray, seeds: np.ndarray, n_words: int
    ) -> list[list[int]]:
        """Return (item index, start, end) for each merged window around one text's seed hits."""
        posting_counts = self._starts[seeds + 1] - self._starts[seeds]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(posting_counts) // _HITS_AT_ONCE)) + 1
        )
        starts = ends = np.zeros(0, np.int64)
        for batch in np.split(np.arange(len(positions)), split_points):
            postings = ranges(self._starts[seeds[batch]], posting_counts[batch])
            item_indices = self._items[postings].astype(np.int64)
            length = self._bounds[item_indices + 1] - self._bounds[item_indices]
            item_start = (
                np.repeat(positions[batch], posting_counts[batch])
                - self._places[postings]
            )
            # Pad the span of a verbatim copy by one item length on each side to allow for edits.
            # Rounding outwards maps items that share a passage to the same few windows.
            step = 1 << np.log2(length).astype(np.int64)
            low = np.maximum((item_start - length) // step * step, 0)
            high = np.minimum(
                (item_start + 2 * length + step - 1) // step * step, n_words
            )
            # Offset each item into a disjoint range so that only windows of the same item merge.
            starts = np.sort(np.append(starts, item_indices * (n_words + 1) + low))
            ends = np.sort(np.append(ends, item_indices * (n_words + 1) + high))
            is_disjoint = starts[1:] > ends[:-1]
            starts = starts[np.append(True, is_disjoint)]
            ends = ends[np.append(is_disjoint, True)]
        return np.stack(
            [*np.divmod(starts, n_words + 1), ends % (n_words + 1)], 1
        ).tolist()


def _choose_seeds(
    words: TokenizedTexts,
    log_probs: np.ndarray,
    required_words: np.ndarray,
    settings: LeakSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions and hashes of all seeds, and the hashes of their prefixes.

    A seed is extended until it is rare or reaches its item's ``required_words``, so every excerpt
    that qualifies as a leak contains a seed. A short item's only possible seed is its full text.
    """
    hashes = words.hashes()
    item_by_word = words.owners()
    word_log_probs = log_probs[words.codes]
    positions = np.arange(len(hashes))
    ngrams = hashes
    ngram_log_probs = word_log_probs
    starts = [positions[:0]]
    seeds = [ngrams[:0]]
    prefixes = [ngrams[:0]]
    length = 1
    while len(positions):
        item_indices = item_by_word[positions]
        is_long_enough = length >= settings.seed_words
        is_rare = ngram_log_probs <= math.log(settings.max_seed_chance)
        is_leak = length >= required_words[item_indices]
        is_short = words.counts[item_indices] < settings.min_words
        is_seed = is_long_enough & np.where(
            is_short, is_rare & is_leak, is_rare | is_leak
        )
        can_extend = ~is_seed & (positions + length < words.bounds[item_indices + 1])
        starts.append(positions[is_seed])
        seeds.append(ngrams[is_seed])
        prefixes.append(ngrams[can_extend & is_long_enough])
        positions = positions[can_extend]
        ngrams = extend_ngram_hashes(ngrams[can_extend], hashes[positions + length])
        ngram_log_probs = (
            ngram_log_probs[can_extend] + word_log_probs[positions + length]
        )
        length = length + 1
    return np.concatenate(starts), np.concatenate(seeds), np.concatenate(prefixes)
