"""Main text extraction for web pages, using consensus among the pages of each host.

Scoring a page in isolation is unreliable, because comments or legal notices may be longer than the
article. However, a host's pages are generated from a few templates. The containers on each page
are scored, the pages of each host vote on the containers' generalised tag and class paths, and a
second pass extracts each page's text using the winning paths.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from factmill.llm.corpus import unpack_row, sanitized_text
from factmill.llm.page_outline import Outline
from factmill.operators.skew import look_up, with_group_totals
from factmill.sources.storage import materialize

_CONTAINERS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "score": pa.int64(), "text": pa.int64()})
)


@dataclass(frozen=True)
class ConsensusSettings:
    """Thresholds for agreement among the pages of a host."""

    # A path needs min_pages supporting pages and min_share of the support for the host's top path.
    # min_share also bounds the number of paths per host, regardless of its page count.
    min_pages: int = 3
    min_share: float = 0.05
    # A content path must be the top-scoring container on more than this fraction of its pages.
    min_wins: float = 1 / 3
    # A path is boilerplate (e.g. a notice) if its texts average at least this many pages each.
    min_repeats: float = 5


def infer_host_templates(
    pages: DataFrame, consensus: ConsensusSettings = ConsensusSettings()
) -> DataFrame:
    """Infer ``content_paths`` (best first) and boilerplate ``fixed_paths`` for each ``host``.

    Hosts with no consensus are omitted. Duplicate pages count once, and pages without a host are
    ignored. Only paths, scores and hashes are shuffled, and partial aggregation ensures that no
    single task receives all the pages of a large host.
    """

    @arrow_udf(from_arrow_type(_CONTAINERS_TYPE))
    def extract_containers(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [Outline(html.as_py()).containers() for html in htmls], _CONTAINERS_TYPE
        )

    host_pages = pages.select(_extract_host().alias("host"), "html").where(
        col("host") != ""
    )
    outlines = host_pages.select(
        "host", extract_containers(sanitized_text("html")).alias("containers")
    ).distinct()
    outlines = materialize(outlines, "outlines")

    path_stats = (
        outlines.select("host", inline("containers"))
        .groupBy("host", "path", "text")
        .count()
        .groupBy("host", "path")
        .agg(F.sum("count").alias("pages"), avg("count").alias("repeats"))
    )
    boilerplate = _filter_by_consensus(path_stats, "pages", consensus).where(
        col("repeats") >= consensus.min_repeats
    )
    boilerplate = boilerplate.groupBy("host").agg(
        sort_array(collect_list("path")).alias("fixed_paths")
    )
    boilerplate = materialize(boilerplate, "fixed-paths")

    content_paths = _filter_by_consensus(
        _count_path_votes(outlines, boilerplate), "votes", consensus
    )
    content_paths = content_paths.where(
        col("votes") > consensus.min_wins * col("pages")
    )
    ranked_paths = sort_array(collect_list(struct(-col("votes"), "path")))["path"]
    content_paths = content_paths.groupBy("host").agg(
        ranked_paths.alias("content_paths")
    )
    path_cols = {
        name: coalesce(name, array()) for name in ("content_paths", "fixed_paths")
    }
    return materialize(
        content_paths.join(boilerplate, "host", "full").withColumns(path_cols),
        "templates",
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text``, with blocks in page order and separated by blank lines.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. ``templates`` may be the output
    of ``infer_host_templates`` for an earlier crawl; by default it is inferred from ``pages``. A
    page with no host, or none of its host's paths, falls back to its own top-scoring container,
    taking the first on ties.

    Pages are never truncated. Null or empty HTML, or a page without an article, yields an empty
    text. Returns one row per input row, including duplicates and null ids, so an empty input gives
    an empty result. An existing ``text`` column is replaced; all others are kept regardless of name.

    Pages are not shuffled if the templates can be broadcast. Otherwise a salted join is used.
    """

    @arrow_udf("string")
    def extract_text(
        htmls: pa.Array, content_paths: pa.Array, boilerplate_paths: pa.Array
    ) -> pa.Array:
        texts = (
            Outline(html.as_py()).main_text(
                content.as_py() or (), set(boilerplate.as_py() or ())
            )
            for html, content, boilerplate in zip(
                htmls, content_paths, boilerplate_paths
            )
        )
        return pa.array(texts, pa.string())

    templates = infer_host_templates(pages) if templates is None else templates
    packed = pages.select(_extract_host().alias("host"), struct("*").alias("row"))
    with_templates = look_up(
        packed, templates, ["host"], ["row.page_id", "row.url"], "left"
    )
    return unpack_row(
        with_templates,
        text=extract_text(sanitized_text("row.html"), "content_paths", "fixed_paths"),
    )


def _extract_host() -> Column:
    url = lower(sanitized_text("url"))
    return regexp_extract(url, r"\A[^/?#]*//(?:[^/?#]*@)?(?:www\.)?([^/?#]*)", 1)


def _count_path_votes(outlines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Count ``pages`` and ``votes`` per host and path. Each page votes for its top-scoring path."""

    def is_eligible(container: Column) -> Column:
        is_boilerplate = coalesce(
            array_contains("fixed_paths", container["path"]), lit(False)
        )
        return (container["score"] > 0) & ~is_boilerplate

    scores = col("eligible.score")
    return (
        look_up(outlines, boilerplate, ["host"], ["containers"], "left")
        .select("host", F.filter("containers", is_eligible).alias("eligible"))
        .withColumn("best", array_position(scores, array_max(scores)) - 1)
        .select("host", "best", posexplode("eligible.path").alias("at", "path"))
        .groupBy("host", "path")
        .agg(
            count("*").alias("pages"), count_if(col("at") == col("best")).alias("votes")
        )
    )


def _filter_by_consensus(
    paths: DataFrame, support_col: str, consensus: ConsensusSettings
) -> DataFrame:
    """Keep paths with enough support, both in absolute terms and relative to the host's maximum."""
    frequent_paths = paths.where(col(support_col) >= consensus.min_pages)
    with_max_support = with_group_totals(
        frequent_paths, ["host"], ["path"], [F.max(support_col).alias("most")]
    )
    return with_max_support.where(col(support_col) >= consensus.min_share * col("most"))
