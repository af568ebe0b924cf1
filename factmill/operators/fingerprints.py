"""Document frequency lookup by term fingerprint, for vocabularies too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from factmill.sources.mapped_table import MappedTable
from factmill.sources.storage import materialize

# With two billion terms, each seed has about a 10% chance of a hash collision.
_SEEDS = 8


def fingerprints(terms: pa.Array, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each word or bucket number, deterministic across tasks."""
    values = terms.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(values, hash_key=f"{seed:016d}", categorize=False).view(
        np.int64
    )


@dataclass(frozen=True)
class MappedFrequencies:
    """Term-to-``df`` lookup using about 12 bytes per term. Terms at ``implied_df`` are omitted."""

    table: MappedTable
    seed: int
    implied_df: int

    @classmethod
    def of(cls, vocabulary: DataFrame, implied_df: int) -> MappedFrequencies | None:
        """Build a lookup from ``term`` to ``df``. Return None if a ``MappedTable`` cannot hold it.

        Most terms in a large corpus occur in a single passage, so ``implied_df`` can be 1 if only
        in-vocabulary terms will be looked up. Otherwise it must be 0.

        Lookups are exact for in-vocabulary terms: a seed is rejected if two terms with different
        frequencies collide.
        """
        is_stored = col("df") > implied_df
        n_stored = vocabulary.where(is_stored).count()
        if not MappedTable.fits(vocabulary.sparkSession, n_stored):
            return None
        for seed in range(_SEEDS):
            hashed = vocabulary.select(_fingerprint(seed).alias("key"), "df").groupBy(
                "key"
            )
            hashed = hashed.agg(F.max("df").alias("df"), F.min("df").alias("least"))
            hashed = materialize(hashed.where(is_stored), "fingerprints")
            if hashed.where(col("least") != col("df")).isEmpty():
                table = MappedTable.build(
                    hashed.withColumnRenamed("df", "value"), n_stored
                )
                return table and cls(table, seed, implied_df)
        return None

    def open(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function mapping terms to document frequencies. Call this inside a task."""
        lookup = self.table.open(self.implied_df)
        return lambda terms: lookup(fingerprints(terms, self.seed))


def _fingerprint(seed: int) -> Column:
    @arrow_udf("long")
    def fingerprint(terms: pa.Array) -> pa.Array:
        return pa.array(fingerprints(terms, seed))

    return fingerprint("term")
