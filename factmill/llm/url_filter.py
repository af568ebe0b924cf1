"""Allow or block pages based only on their URL.

Hand-written rules take precedence, and gradient-boosted trees on lexical features classify the
rest. Rules, features and trees are all column expressions, so inference needs no Python UDFs or
shuffles. Training also stays in the executor JVMs: no labelled rows are collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from factmill.llm.boosting import BoostedTrees, BoostingSettings
from factmill.llm.corpus import bounded_sample, unpack_row
from factmill.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Suffixes that are target-encoded by their block rate among the labelled URLs: the last one, two
# and three labels of the host, and the file extension of the path.
_SUFFIXES = ("top_level", "domain", "subdomain", "extension")
# Pseudo-count, in URLs, for smoothing a suffix's block rate towards the global block rate.
_SUFFIX_SMOOTHING = 2.0
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the total (``n``) and ``blocked`` counts of labelled URLs per suffix."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_labelled: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> UrlModel:
        """Fit on at most ``max_labelled`` distinct rows of ``url`` and boolean ``blocked``.

        Rows with a null are dropped, and conflicting labels resolve to blocked. A model fitted on
        empty input allows every URL.
        """
        by_url = labelled_urls.select("url", "blocked").dropna().groupBy("url")
        sample = bounded_sample(
            by_url.agg(F.max("blocked").alias("blocked")), max_labelled, "url"
        )
        # Use out-of-fold suffix statistics to avoid target leakage. Half of the hosts are each
        # assigned to a single fold, so the trees learn to classify both seen and unseen hosts.
        fold_by_host = pmod(F.hash("host"), lit(2)) == 0
        fold_hash = xxhash64(when(fold_by_host, col("host")).otherwise(col("url")))
        features_df = _extract_url_features(sample).withColumn(
            "fold", pmod(fold_hash, lit(_NUM_FOLDS)).cast("int")
        )
        features_df = materialize(
            features_df.withColumn("blocked", col("row.blocked")), "urls"
        )
        global_rate = features_df.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0

        other_folds = array_remove(sequence(lit(0), lit(_NUM_FOLDS)), col("fold"))
        suffix_stats = materialize(
            features_df.select(
                "fold", "blocked", explode(array(*_SUFFIXES)).alias("suffix")
            )
            .withColumn("fold", explode(other_folds))
            .groupBy("fold", "suffix")
            .agg(count("*").alias("n"), count_if("blocked").alias("blocked")),
            "url-suffixes",
        )
        feature_cols = [
            *_lexical_features(),
            *(f"{suffix}_share" for suffix in _SUFFIXES),
        ]
        train_df = _with_suffix_block_rates(
            features_df, suffix_stats, global_rate
        ).select(*feature_cols, "blocked")
        trees = BoostedTrees.fit(
            materialize(train_df, "url-features"), feature_cols, "blocked", settings
        )
        return cls(trees, suffix_stats.filter(col("fold") == _NUM_FOLDS), global_rate)

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

        The longest matching rule applies, with ties going to block rules. If none matches, ``rule``
        is null and the URL is blocked when its score exceeds ``threshold``. A null URL or one
        without ``://`` gets an empty host and path and is classified by the trees. URLs are never
        truncated. Rows are scored independently, with one output row per input row.
        """
        features_df = _extract_url_features(pages).withColumn("fold", lit(_NUM_FOLDS))
        scored = _with_suffix_block_rates(
            features_df, self.suffixes, self.blocked_share
        ).withColumns(
            {
                "fitting": _longest_matching_rule(rules),
                "block_score": self.trees.probability(),
            }
        )
        model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        return unpack_row(
            scored,
            host=col("host"),
            path=col("path"),
            rule=col("fitting.name"),
            verdict=coalesce("fitting.verdict", model_verdict),
            block_score=col("block_score"),
        )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_features(pages: DataFrame) -> DataFrame:
    """Extract URL parts, features and hashed suffixes, keeping the input in the ``row`` struct."""
    url = coalesce(col("url").cast("string"), lit(""))
    parts = pages.select(
        struct("*").alias("row"),
        url.alias("url"),
        extract_host(url).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1).alias("query"),
    )
    suffixes = [substring_index("host", ".", -n_labels) for n_labels in (1, 2, 3)]
    suffixes.append(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1))
    hashed = {
        name: xxhash64(lit(name), suffix) for name, suffix in zip(_SUFFIXES, suffixes)
    }
    features = {
        name: value.cast("double") for name, value in _lexical_features().items()
    }
    return parts.withColumns(features | hashed)


def _lexical_features() -> dict[str, Column]:
    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))

    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "n_parameters": count_matches("query", "[^&;]+"),
        "query_length": length("query"),
    }


def _entropy(col_name: str) -> Column:
    """Compute the character-level Shannon entropy of a string column, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        prob = 1 - length(replace(col_name, char)) / length(col_name)
        return acc - prob * log2(prob)

    distinct_chars = array_remove(array_distinct(split(col_name, "")), "")
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)


def _with_suffix_block_rates(
    features_df: DataFrame, suffix_stats: DataFrame, global_rate: float
) -> DataFrame:
    """Add each suffix's smoothed block rate, defaulting to ``global_rate`` for unseen suffixes.

    ``suffix_stats`` has a few fixed-width rows per sampled URL, which bounds the broadcast size.
    """
    smoothed_rate = (col("blocked") + _SUFFIX_SMOOTHING * global_rate) / (
        col("n") + _SUFFIX_SMOOTHING
    )
    block_rates = suffix_stats.select("fold", "suffix", smoothed_rate)
    for name in _SUFFIXES:
        lookup_df = broadcast(block_rates.toDF("fold", name, f"{name}_share"))
        features_df = features_df.join(lookup_df, ["fold", name], "left")
    return features_df.fillna({f"{name}_share": global_rate for name in _SUFFIXES})


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
