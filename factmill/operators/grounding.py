"""Verify that the evidence quoted by a model appears in the source document."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, posexplode, when
from pyspark.sql.types import StructType

from factmill.functions.filings import non_empty_sections
from factmill.functions.substrings import count_containing_texts
from factmill.functions.text import normalize
from factmill.operators.skew import salted_join
from factmill.operators.tiles import Side, compare_in_tiles
from factmill.sources.schemas import RUN_TASK_KEY
from factmill.sources.storage import materialize

_QUOTE_KEY = ["doc_id", "quote"]


def ground_quotes(
    answers: DataFrame,
    passages: DataFrame,
    filings: DataFrame,
    quotes_per_block: int = 20_000,
    texts_per_block: int = 2_000,
) -> DataFrame:
    """Count passages and sections containing each accepted answer's quote, and add a ``verdict``.

    Matching ignores case and whitespace. A document's distinct quotes are searched for together,
    so its text is scanned once regardless of how many answers refer to it.
    """
    answer_quotes = answers.filter(col("outcome") == "ok").select(
        *RUN_TASK_KEY, nullif(normalize("source_text"), lit("")).alias("quote")
    )
    answer_quotes = materialize(answer_quotes, "quotes")
    distinct_quotes = answer_quotes.select(*_QUOTE_KEY).dropna().distinct()

    texts = passages.select("doc_id", col("chunk_id").alias("text_no"), "text").union(
        filings.select("doc_id", posexplode(non_empty_sections()))
    )
    texts = texts.join(answer_quotes.select("doc_id").distinct(), "doc_id", "left_semi")
    doc_ids = passages.select("doc_id").union(filings.select("doc_id"))
    tile_counts = compare_in_tiles(
        Side(distinct_quotes, ["quote"], quotes_per_block),
        Side(
            texts.withColumn("text", normalize("text")),
            ["text_no"],
            texts_per_block,
            doc_ids,
        ),
        ["doc_id"],
        _count_quote_matches,
        StructType.fromDDL("doc_id long, quote string, n_places long"),
    )
    totals = tile_counts.groupBy(*_QUOTE_KEY).agg(F.sum("n_places").alias("n_places"))
    verdict = (
        when(col("quote").isNull(), "no_quote")
        .when(col("is_known").isNull(), "no_document")
        .when(col("n_places") > 0, "found")
        .otherwise("not_found")
    )
    known_docs = doc_ids.distinct().withColumn("is_known", lit(True))
    # Resolve the distinct quotes first so that the much larger answers table is joined only once.
    answer_quotes = answer_quotes.withColumn("said", coalesce("quote", lit("")))
    resolved = answer_quotes.select(*_QUOTE_KEY, "said").distinct()
    resolved = salted_join(resolved, known_docs, ["doc_id"], ["said"], "left").join(
        totals, _QUOTE_KEY, "left"
    )
    return (
        salted_join(
            answer_quotes, resolved.drop("quote"), ["doc_id", "said"], RUN_TASK_KEY
        )
        .fillna({"n_places": 0})
        .select(*RUN_TASK_KEY, "n_places", verdict.alias("verdict"))
    )


def _count_quote_matches(quotes: pa.Table, texts: pa.Table) -> pa.Table:
    match_counts = count_containing_texts(
        quotes["quote"].to_pylist(), texts["text"].to_pylist()
    )
    return quotes.append_column("n_places", pa.array(match_counts)).filter(
        match_counts > 0
    )
