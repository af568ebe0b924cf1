"""Detect credentials in text.

Three regexes match well-known formats. Any other long token is flagged as a secret if it is much
more likely under a character Markov model of random strings than under one of ordinary identifiers.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    base64,
    col,
    concat_ws,
    elt,
    explode,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from factmill.functions.arrays import literal_array
from factmill.llm.corpus import bounded_sample, broadcast_model, sanitized_text
from factmill.llm.words import (
    map_text_blocks,
    to_code_point_offsets,
    group_structs_by_text,
    matches,
    ranges,
    runs,
    unique_counts,
    utf8_buffers,
)
from factmill.sources.storage import materialize

# Maps each known kind of secret to its regex, the capture group holding the value, and the value's
# minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# The kind reported for secrets detected only by the Markov models.
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Characters used in keys and identifiers. Symbol 0 encodes all others and the start of a string.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_SYMBOLS = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8)
_BASE = len(_ALPHABET) + 1
# Markov order: the number of preceding characters used as context.
_ORDER = 2
# Smoothing weight, in pseudo-counts, given to the next lower-order distribution.
_SMOOTHING = 30.0


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each character and context, in nats."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, max_labelled: int = 200_000) -> SecretModel:
        """Train on at most ``max_labelled`` rows with a string ``value`` and a boolean ``random``.

        Rows containing nulls are ignored. If either class is missing, the model detects nothing.
        """
        labelled = samples.select("value", "random").dropna()
        transition_counts = (
            bounded_sample(labelled, max_labelled, "value")
            .mapInArrow(_count_transitions, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((2,) + (_BASE,) * (_ORDER + 1))
        counts.flat[transition_counts["cell"].to_numpy()] = transition_counts[
            "n"
        ].to_numpy()
        ordinary, random = counts
        if not (ordinary.any() and random.any()):
            return cls(np.zeros(ordinary.size, np.float32))
        return cls(
            np.log(_conditional_probs(random) / _conditional_probs(ordinary))
            .astype(np.float32)
            .ravel()
        )

    def scan(
        self, docs: DataFrame, min_length: int = 20, min_log_ratio: float = 1.0
    ) -> DataFrame:
        """Add a ``secrets`` column of ``kind``, ``start`` and exclusive ``end``, in code points.

        Spans are sorted by start, then in ``KINDS`` order. Matches of the same pattern never
        overlap, but matches of different patterns may. The model also flags tokens of at least
        ``min_length`` characters with a mean log-likelihood ratio of at least ``min_log_ratio``,
        unless a pattern match already covers them.

        Texts are never truncated, and null or empty texts have no secrets. Rows are scanned
        independently, giving one output row per input row.
        """
        model_bc = broadcast_model(docs, self)

        def scan_block(texts: pa.Array) -> pa.Array:
            spans = _find_pattern_matches(texts)
            tokens = model_bc.value._random_tokens(texts, min_length, min_log_ratio)
            spans = np.concatenate([spans, tokens[~_is_covered(tokens, spans)]])
            text_indices, start, end, kind = spans[np.lexsort(spans.T[[3, 1, 0]])].T
            kind = pa.array(KINDS).take(kind)
            return group_structs_by_text(
                text_indices, len(texts), kind=kind, start=start, end=end
            )

        @arrow_udf("array<struct<kind: string, start: long, end: long>>")
        def find_secrets(texts: pa.Array) -> pa.Array:
            return map_text_blocks(texts, scan_block)

        return docs.withColumn("secrets", find_secrets(sanitized_text()))

    def _random_tokens(
        self, texts: pa.Array, min_length: int, min_log_ratio: float
    ) -> np.ndarray:
        """Return a ``(text index, start, end, kind)`` row for each token classified as random."""
        data, offsets = utf8_buffers(texts)
        symbols = _SYMBOLS[data]
        starts, ends = runs(symbols > 0, offsets)
        is_long = ends - starts >= min_length
        starts, lengths = starts[is_long], (ends - starts)[is_long]
        ratios = self.log_ratios[
            _transitions(symbols[ranges(starts, lengths)], lengths)
        ]
        is_random = (
            np.add.reduceat(ratios, np.cumsum(lengths) - lengths)
            >= min_log_ratio * lengths
        )

        starts = starts[is_random]
        lengths = lengths[is_random]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        text_starts, starts = to_code_point_offsets(
            data, np.stack([offsets[text_indices], starts])
        )
        kinds = np.full(len(starts), KINDS.index(RANDOM))
        return np.stack(
            [text_indices, starts - text_starts, starts - text_starts + lengths, kinds],
            axis=1,
        )


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic samples for ``SecretModel.fit`` from at most ``max_documents`` texts.

    Negative samples are phrases from the corpus and Python's documentation, formatted as
    identifiers. The latter keep the samples usable even if the corpus is empty or has no Latin
    letters. Positive samples are digests of the same phrases, encoded in common API key formats.
    """
    trigram_pattern = r"(?<![A-Za-z0-9])[A-Za-z]++(?: [A-Za-z]++){2}(?![0-9])"
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    phrases = (
        bounded_sample(texts, max_documents, "doc_id", "text")
        .select(
            explode(regexp_extract_all("text", lit(trigram_pattern), 0)).alias("phrase")
        )
        .union(_programming_phrases(docs.sparkSession))
        .distinct()
    )
    phrase = col("phrase")
    digest = sha2("phrase", 256)
    number = pmod(xxhash64(phrase), lit(2100)).cast("string")
    encoded = base64(unhex(digest)).substr(1, 40)

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    def build_sample(is_random: bool, *styles: Column) -> Column:
        value = elt(pmod(F.hash(phrase), lit(len(styles))) + 1, *styles)
        return struct(value.alias("value"), lit(is_random).alias("random"))

    identifier = build_sample(
        False,
        join_words(phrase, ""),
        join_words(phrase, "_"),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), ""),
        join_words(upper(phrase), "_"),
        join_words(concat_ws(" ", phrase, number), "-"),
        join_words(concat_ws(" ", number, phrase), "/"),
    )
    key = build_sample(
        True,
        digest.substr(1, 40),
        upper(digest.substr(1, 40)),
        encoded,
        translate(encoded, "+/", "-_"),
        translate(encoded, "+/", ""),
        upper(translate(encoded, "+/", "")),
        lower(translate(encoded, "+/", "")),
    )
    return materialize(
        phrases.select(inline(array(identifier, key))), "labelled-strings"
    )


def _programming_phrases(spark: SparkSession, count: int = 30_000) -> DataFrame:
    """Generate three-word phrases by sampling words from Python's bundled language reference."""
    words = sorted(set(re.findall("[a-z]{2,}", " ".join(topics.values()).lower())))
    word_array = literal_array(words, "string")
    sampled_words = (
        word_array[pmod(F.hash("id", lit(i)), lit(len(words)))] for i in range(3)
    )
    return spark.range(count).select(concat_ws(" ", *sampled_words))


def _find_pattern_matches(texts: pa.Array) -> np.ndarray:
    """Return a ``(text index, start, end, kind)`` row for each regex match.

    Texts are prefiltered so that only those with a match are converted to Python strings.
    """
    spans = []
    for kind, (pattern, group, min_length) in enumerate(PATTERNS.values()):
        compiled = re.compile(pattern, re.ASCII)
        for text_index in np.flatnonzero(matches(texts, pattern)):
            for match in compiled.finditer(texts[text_index].as_py()):
                if match.end(group) - match.start(group) >= min_length:
                    spans.append((text_index, *match.span(), kind))
    return np.array(spans, np.int64).reshape(-1, 4)


def _is_covered(spans: np.ndarray, other_spans: np.ndarray) -> np.ndarray:
    """Return whether each span is contained in one of ``other_spans`` from the same text."""
    starts, ends = (spans[:, 0] << 32) + spans[:, 1:3].T
    other_starts, other_ends = (other_spans[:, 0] << 32) + other_spans[:, 1:3].T
    order = np.argsort(other_starts)
    running_max_end = np.append(-1, np.maximum.accumulate(other_ends[order]))
    return (
        running_max_end[np.searchsorted(other_starts[order], starts, "right")] >= ends
    )


def _transitions(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context as a flat index into the transition table.

    ``symbols`` holds concatenated strings of the given ``lengths``. Context resets at each string.
    """
    symbols, positions = symbols.astype(np.int64), ranges(
        np.zeros_like(lengths), lengths
    )
    lagged = (np.roll(symbols, lag) * (positions >= lag) for lag in range(_ORDER + 1))
    return sum(symbol * _BASE**lag for lag, symbol in enumerate(lagged))


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_buffers(batch["value"])
        lengths = np.diff(offsets)
        is_random = np.repeat(batch["random"].to_numpy(zero_copy_only=False), lengths)
        flat_indices = _transitions(_SYMBOLS[data], lengths) + is_random * _BASE ** (
            _ORDER + 1
        )
        yield pa.record_batch(list(unique_counts(flat_indices)), ["cell", "n"])


def _conditional_probs(counts: np.ndarray) -> np.ndarray:
    """Return smoothed probabilities of the symbol on the last axis, given the preceding axes."""
    lower_order = (
        _conditional_probs(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _BASE
    )
    return (counts + _SMOOTHING * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING
    )
