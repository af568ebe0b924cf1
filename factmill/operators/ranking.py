"""Top-k rows per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from factmill.functions.measures import to_fixed_point

_NUM_SALTS = 256


def score_ordering(*tiebreakers: str) -> list[Column | str]:
    """Return the sort order for hits: rounded score descending, then ``tiebreakers``."""
    return [to_fixed_point("score").desc(), *tiebreakers]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int | None,
    group_limit: Column | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    ``group_limit`` sets a per-group limit; ``k`` is then the largest such limit, or None if
    unknown. Spark limits each partition to ``k`` rows per group before the shuffle, so no task
    receives an entire large group. When that pushdown does not apply, groups are salted and each
    subgroup is limited first.
    """

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt).orderBy(*order_cols)
        ranked = candidates.withColumn("rank", row_number().over(window))
        for limit in (k, group_limit):
            ranked = ranked if limit is None else ranked.filter(col("rank") <= limit)
        return ranked

    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k is None or k > int(pushdown_threshold):
        df = rank_and_limit(df, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    return rank_and_limit(df)
