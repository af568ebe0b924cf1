"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al. 2007). A variant of a
line marks gaps in it, each of which either replaces one deleted word or is empty. Two lines are
within ``k`` edits if and only if they share a variant with ``k`` gaps. All lines sharing a variant
are therefore near duplicates of each other, and each only needs to be compared with the earliest.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from factmill.functions.arrays import let
from factmill.llm.corpus import row_key, settle, unpack_row, join_doc_attributes
from factmill.operators.sizing import with_pushdown_barrier, partition_by
from factmill.operators.skew import salted_join, with_group_totals
from factmill.sources.storage import materialize

# Scripts written without spaces. The range check lets most characters skip the script lookup.
_UNSPACED_CHARACTER = (
    r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]"
)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 4
) -> DataFrame:
    """Remove each line of ``text`` that is within ``max_edits`` edits of an earlier line.

    An edit inserts, deletes or replaces a word. Lines are split on line feeds, and words on spaces,
    tabs and carriage returns. In unspaced scripts (Han, kana and Thai), each character is a word.
    Lines with fewer than ``min_words`` words must match word for word, since an edit would change
    too much of them. Blank lines are always kept. Lines are ordered by ``doc_id`` (nulls last) and
    then by position; an earlier line counts even if it is itself removed. A line of ``n`` words
    that overlaps substantially with another generates about ``(2n) ** max_edits`` keys.

    Adds ``n_exact`` and ``n_near``, the counts of removed lines. All rows are kept, with an empty
    text if every line is removed; null text stays null. Different texts with the same id are
    ordered by their hash. Rows with the same id and text count as one document.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = docs.select(row_key().alias("key"), col("text").cast("string"))
    lines = materialize(_line_digests(texts, max_edits, min_words), "lines")

    duplicates = _find_later_occurrences(
        lines.select("line", "digest", "digest_2"), "digest", "digest_2"
    )
    duplicates = materialize(
        duplicates.select("line", lit(True).alias("is_exact")), "repeated-lines"
    )
    if max_edits:
        candidate_ids = _find_candidate_lines(lines).join(
            duplicates, "line", "left_anti"
        )
        candidates = settle(
            _attach_line_text(texts, settle(candidate_ids, "shared-lines")),
            "suspect-lines",
        )
        near_duplicates = _find_near_duplicates(candidates, max_edits).select(
            "line", lit(False).alias("is_exact")
        )
        duplicates = duplicates.unionByName(near_duplicates)

    removed_lines = (
        duplicates.distinct()
        .groupBy(_document_key("line"))
        .agg(
            collect_list("line.no").alias("removed"),
            count_if("is_exact").alias("n_exact"),
            count_if(~col("is_exact")).alias("n_near"),
        )
    )
    text = col("row.text")
    return unpack_row(
        join_doc_attributes(docs, removed_lines),
        text=when(col("removed").isNull(), text).otherwise(
            _drop_lines(text, col("removed"))
        ),
        n_exact=coalesce("n_exact", lit(0)),
        n_near=coalesce("n_near", lit(0)),
    )


def within_edits(first: Column, second: Column, max_edits: int) -> Column:
    """Check in linear time whether the edit distance of two arrays is at most ``max_edits``."""
    if not max_edits:
        return first == second

    def match_after_edit(mismatch_pos: Column) -> Column:
        def get_suffix(words: Column, skip: int) -> Column:
            return F.slice(words, mismatch_pos + skip, F.size(words))

        suffix_pairs = (
            struct(
                get_suffix(first, first_skip).alias("first"),
                get_suffix(second, second_skip).alias("second"),
            )
            for first_skip, second_skip in ((1, 1), (1, 0), (0, 1))
        )
        return when(mismatch_pos == 0, True).otherwise(
            exists(
                array(*suffix_pairs),
                lambda pair: within_edits(pair.first, pair.second, max_edits - 1),
            )
        )

    matches = zip_with(first, second, lambda x, y: x.eqNullSafe(y))
    return let(array_position(matches, False).cast("int"), match_after_edit)


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _normalize_whitespace(line: Column) -> Column:
    """Separate words with single spaces. Most lines already are, so they skip the replacement."""
    is_irregular = line.contains("  ") | line.contains("\t") | line.contains("\r")
    is_unspaced = (octet_length(line) > F.length(line)) & line.rlike(
        _UNSPACED_CHARACTER
    )
    normalized = regexp_replace(
        regexp_replace(line, _UNSPACED_CHARACTER, " $0 "), r"[ \t\r]+", " "
    )
    return trim(when(is_irregular | is_unspaced, normalized).otherwise(line))


def _line_id() -> Column:
    return struct("key.id", "key.text_hash", "no").alias("line")


def _document_key(line_col: str) -> Column:
    return struct(f"{line_col}.id", f"{line_col}.text_hash").alias("key")


def _drop_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(_split_lines(text), join_remaining)


def _line_digests(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Compute the word count, two digests and ``segments`` for each non-blank ``line``.

    ``segments`` is null for lines with fewer than ``min_words`` words. This is the only step that
    scans every line, so it avoids splitting lines into words.
    """
    text, n_words = col("text"), col("n_words")
    word_count_expr = octet_length(text) - octet_length(replace(text, lit(" "))) + 1
    lines = texts.select(
        "key", posexplode_outer(_split_lines("text")).alias("no", "text")
    )
    return (
        with_pushdown_barrier(
            lines.select(_line_id(), _normalize_whitespace(text).alias("text"))
        )
        .filter(text != "")
        .withColumn("n_words", word_count_expr)
        .select(
            "line",
            n_words,
            xxhash64(text).alias("digest"),
            xxhash64(n_words, text).alias("digest_2"),
            when(n_words >= min_words, _segment_hashes(text, n_words, max_edits)).alias(
                "segments"
            ),
        )
    )


def _segment_hashes(text: Column, n_words: Column, max_edits: int) -> Column:
    """Hash a line's segments so that any two lines within ``max_edits`` share at least one hash.

    Of ``max_edits + 1`` disjoint segments, at least one is unedited: the first, the last, or an
    inner one shifted by at most ``max_edits`` words. Widths are powers of two so that lines of
    similar length use the same width. The returned array may contain nulls.
    """

    def hash_segments(width: Column) -> list[Column]:
        shifts = range(-max_edits, max_edits + 1)
        inner_ends = [
            (i, (i + 1) * width + shift)
            for i in range(1, max_edits)
            for shift in shifts
        ]
        segments = [
            (i, _take_words(_take_words(text, end), -width)) for i, end in inner_ends
        ]
        segments += [
            (0, _take_words(text, width)),
            (max_edits, _take_words(text, -width)),
        ]
        return [xxhash64(lit(i), segment) for i, segment in segments]

    def get_segment_width(length: Column) -> Column:
        max_width = greatest(floor(length / (max_edits + 1)), lit(1))
        return F.pow(lit(2), floor(log2(max_width + 0.5))).cast("int")

    base_width = get_segment_width(n_words)
    min_width = get_segment_width(n_words - max_edits)
    return array(
        *hash_segments(base_width),
        *(when(min_width != base_width, h) for h in hash_segments(min_width)),
    )


def _take_words(text: Column, count: Column) -> Column:
    """Return the first ``count`` words, or the last ``-count`` words if ``count`` is negative."""
    return call_function("substring_index", text, lit(" "), count)


def _find_later_occurrences(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Return all lines except the ``earliest`` in each ``key_cols`` group."""
    grouped = with_group_totals(
        lines, key_cols, ["line"], [F.min("line").alias("earliest")], 2
    )
    return grouped.filter(col("line") != col("earliest"))


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """Find the few near-duplicate candidates: lines that share a segment with a different line.

    ``most_words`` is an upper bound on the word count of a matching line.
    """
    segments = lines.select(
        "line", "n_words", "digest", explode("segments").alias("segment")
    )
    digests_differ = (F.min("digest") < F.max("digest")).alias("differ")
    aggregates = [digests_differ, F.max("n_words").alias("most_words")]
    shared_segments = with_group_totals(
        segments, ["segment"], ["line"], aggregates, having=col("differ")
    )
    return shared_segments.groupBy("line").agg(F.max("most_words").alias("most_words"))


def _attach_line_text(texts: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Add the normalized ``text`` of each candidate ``line``."""

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda candidate: candidate.withField("text", lines[candidate.no])
        )

    by_document = candidate_ids.groupBy(_document_key("line"))
    doc_candidates = by_document.agg(
        collect_list(struct("line.no", "most_words")).alias("wanted")
    )
    return (
        texts.join(doc_candidates.hint("shuffle_hash"), "key")
        .select("key", inline(let(_split_lines("text"), attach_text)))
        .select(
            _line_id(), "most_words", _normalize_whitespace(col("text")).alias("text")
        )
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Find lines that share a variant with an earlier line, verifying the edit distance."""
    candidates = partition_by(candidates, "line").distinct()
    variants = _variant_hashes(
        candidates.withColumn("words", split("text", " ")), max_edits
    )
    shared_variants = settle(
        with_group_totals(variants, ["variant"], ["line"], [], 2), "shared-variants"
    )
    earliest_matches = (
        _find_later_occurrences(shared_variants.select("line", "variant"), "variant")
        .groupBy("line")
        .agg(F.min("earliest").alias("earliest"))
    )
    texts = candidates.select("line", "text")
    pairs = salted_join(
        earliest_matches, texts.toDF("earliest", "theirs"), ["earliest"], ["line"]
    )
    is_near_duplicate = within_edits(col("words")[0], col("words")[1], max_edits)
    words = array(split("text", " "), split("theirs", " ")).alias("words")
    return with_pushdown_barrier(
        pairs.join(texts, "line").select("line", words)
    ).filter(is_near_duplicate)


def _variant_hashes(lines: DataFrame, n_gaps: int) -> DataFrame:
    """For each ``line``, compute the hash of every ``variant`` with ``n_gaps`` gaps.

    A variant's hash is the XOR of its (word, position) hashes, where gaps also occupy a position.
    Deleting a word removes its term. An empty gap shifts all later words by one, and the resulting
    hash deltas are precomputed per line, so the cost per variant is independent of line length.
    """
    words = col("words")
    variant = col("variant")
    shift = col("shift")

    def get_shift_deltas(offset: int) -> Column:
        def get_word_delta(word: Column, pos: Column) -> Column:
            return xxhash64(word, pos + offset).bitwiseXOR(
                xxhash64(word, pos + offset + 1)
            )

        return _suffix_xors(transform(words, get_word_delta), F.size(words))

    # Empty gaps represent extra words in the other line, so its length limits how many are needed.
    max_shift = floor((n_gaps + col("most_words") - F.size(words)) / 2)
    word_hashes = transform(words, lambda word, pos: xxhash64(word, pos))
    # Append an empty sentinel word so that trailing gaps affect the hash.
    rows = lines.withColumns({"words": array_append(words, ""), "max_shift": max_shift})
    rows = rows.withColumns(
        {
            "moves": array(
                *(
                    when(col("max_shift") > i, get_shift_deltas(i))
                    for i in range(n_gaps)
                )
            ),
            "variant": aggregate(
                word_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            ),
            "shift": lit(0),
            "choice": lit(0),
        }
    )
    # Choice 2i inserts an empty gap before word i, and 2i + 1 deletes that word.
    choice = col("choice")
    gap_pos = shiftright(choice, 1)
    is_deletion = choice % 2
    hash_delta = when(is_deletion == 1, xxhash64(words[gap_pos], gap_pos + shift))
    next_variant = variant.bitwiseXOR(
        hash_delta.otherwise(col("moves")[shift][gap_pos])
    )
    next_choices = sequence(choice + is_deletion, 2 * F.size(words) - 2)
    for _ in range(n_gaps):
        rows = (
            rows.withColumn("choice", explode(next_choices))
            .filter((is_deletion == 1) | (shift < col("max_shift")))
            .withColumns({"variant": next_variant, "shift": shift + 1 - is_deletion})
        )
    return rows.select("line", "variant")


def _suffix_xors(values: Column, size: Column) -> Column:
    """Compute the inclusive suffix XOR of an array, doubling the stride at each step."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: x.bitwiseXOR(coalesce(get(acc, i + stride), lit(0)))
        )

    return aggregate(
        sequence(lit(0), F.length(F.bin(size)) - 1), values, apply_scan_step
    )
