"""Filter and annotate rows by id without shuffling them, for id sets of any size."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    getbit,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from factmill.operators.sizing import broadcast_limit
from factmill.operators.skew import salted_join
from factmill.sources.mapped_table import MappedTable
from factmill.sources.storage import materialize

# Size of one id in a broadcast hash table.
_ID_BYTES = 32
# Per Bloom filter block: number of 64-bit words, broadcast size in bytes, and average number of
# ids. This gives a false positive rate of about 1 in 130.
_WORDS, _BLOCK_BYTES, _BLOCK_IDS = 8, 112, 48


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter (Putze et al. 2007), stored as a table with one row per block.

    Each id sets one bit in every word of a single block, so building the filter is an aggregation
    and probing it is a broadcast join. It takes 1/14 of the space of the raw ids.
    """

    blocks: DataFrame
    n_blocks: int
    seed: int

    @classmethod
    def of(cls, ids: DataFrame, n_ids: int, seed: int = 0) -> BloomFilter | None:
        """Build a filter from ``n_ids`` ids, or return None if it is too large to broadcast."""
        n_blocks = 1 + n_ids // _BLOCK_IDS
        if n_blocks * _BLOCK_BYTES > broadcast_limit(ids.sparkSession):
            return None
        block, bits = _block_and_bits(ids[0], n_blocks, seed)
        one = lit(1).cast("long")
        masks = {
            word: call_function("shiftleft", one, bit) for word, bit in bits.items()
        }
        words = (bit_or(mask).alias(word) for word, mask in masks.items())
        blocks = ids.groupBy(block.alias(f"_block_{seed}")).agg(*words)
        return cls(materialize(blocks, "bloom-filter"), n_blocks, seed)

    def probe(self, df: DataFrame, row_id: Column) -> tuple[DataFrame, Column]:
        """Return ``df`` joined to its blocks, and a membership predicate with no false negatives."""
        block, bits = _block_and_bits(row_id, self.n_blocks, self.seed)
        probed_df = df.join(
            broadcast(self.blocks), block == col(f"_block_{self.seed}"), "left"
        )
        all_bits_set = reduce(
            operator.and_, (getbit(word, bit) == 1 for word, bit in bits.items())
        )
        return probed_df, coalesce(all_bits_set, lit(False))


@dataclass(frozen=True)
class _IdSet:
    rows: DataFrame
    count: int

    def fit_a_broadcast(self) -> bool:
        return self.count * _ID_BYTES <= broadcast_limit(self.rows.sparkSession)


def filter_by_ids(
    df: DataFrame, selected_ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose integer ``key`` appears in ``selected_ids``.

    Only ids are shuffled. The smaller of the included and excluded id sets is sent to executors:
    as a broadcast if it fits, else as a Bloom filter plus its false positives, else as a mapped
    table. Every strategy is exact. The rows themselves are shuffled only if none of them fits.
    """
    df = df.dropna(subset=key)
    id_flags = selected_ids.select(key, lit(True).alias("is_chosen"))
    flagged_ids = materialize(
        df.select(key).join(id_flags, key, "left").distinct(), "chosen-ids"
    )
    n_included, n_excluded = flagged_ids.agg(
        F.count("is_chosen"), count_if(isnull("is_chosen"))
    ).first()
    included = _IdSet(flagged_ids.filter("is_chosen").select(key), n_included)
    excluded = _IdSet(flagged_ids.filter(isnull("is_chosen")).select(key), n_excluded)

    smaller, larger = (
        (included, excluded) if n_included <= n_excluded else (excluded, included)
    )
    if smaller.fit_a_broadcast():
        join_type = "left_semi" if smaller is included else "left_anti"
        return df.join(broadcast(smaller.rows), key, join_type)
    probed_df, is_in_smaller = _apply_bloom_cascade(df, key, smaller, larger)
    return probed_df.filter(
        is_in_smaller if smaller is included else ~is_in_smaller
    ).select(*df.columns)


def with_lookup_value(
    df: DataFrame,
    key: str,
    output_col: str,
    lookup_df: DataFrame,
    n_entries: int,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the lookup value for each row's ``key``, or null if there is none.

    ``lookup_df`` has ``n_entries`` rows, each a unique integer key and a non-negative integer
    value. It is broadcast or used as a mapped table. If neither fits, this falls back to a shuffle
    join salted by ``spread_by``.
    """
    lookup_df = lookup_df.select(*(lookup_df[i].cast("long") for i in range(2)))
    if n_entries * _ID_BYTES <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df.toDF(key, output_col)), key, "left")
    table = MappedTable.build(lookup_df.toDF("key", "value"), n_entries)
    if table is None:
        return salted_join(
            df, lookup_df.toDF(key, output_col), [key], spread_by or [key], "left"
        )

    @arrow_udf("long")
    def lookup_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = table.open(default=-1)
        for keys in batches:
            values = lookup(keys.to_numpy())
            yield pa.array(values, mask=values < 0)

    return df.withColumn(output_col, lookup_udf(col(key).cast("long")))


def _apply_bloom_cascade(
    df: DataFrame, key: str, members: _IdSet, non_members: _IdSet, depth: int = 0
) -> tuple[DataFrame, Column]:
    """Return ``df`` with helper columns, and a predicate matching ``members`` but no ``non_members``.

    All ids are known, so a Bloom filter's false positives can be computed up front. Separating them
    from the members is the same problem, over 100 times smaller, and is solved recursively.
    """
    bloom = not members.fit_a_broadcast() and BloomFilter.of(
        members.rows, members.count, depth
    )
    if not bloom:
        flag_col = f"_listed_{depth}"
        lookup_df = members.rows.select(key, lit(1))
        return with_lookup_value(
            df, key, flag_col, lookup_df, members.count
        ), isnotnull(flag_col)
    probed_non_members, might_contain = bloom.probe(non_members.rows, col(key))
    false_positives = materialize(
        probed_non_members.filter(might_contain).select(key), "bloom-mistakes"
    )
    df, might_contain = bloom.probe(df, col(key))
    df, is_false_positive = _apply_bloom_cascade(
        df, key, _IdSet(false_positives, false_positives.count()), members, depth + 1
    )
    return df, might_contain & ~is_false_positive


def _block_and_bits(
    row_id: Column, n_blocks: int, seed: int
) -> tuple[Column, dict[str, Column]]:
    """Return an id's block index and its bit position in each word, keyed by word column name."""
    block_hash, bit_hash = (
        xxhash64(lit(2 * seed + n), row_id.cast("long")) for n in range(2)
    )
    bits = (
        shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(_WORDS)
    )
    return pmod(block_hash, lit(n_blocks)), {
        f"_word_{seed}_{n}": bit for n, bit in enumerate(bits)
    }
