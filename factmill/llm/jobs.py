"""Jobs that each apply a single operator to an entire stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from factmill.functions.arrays import count_where
from factmill.llm import stages
from factmill.llm.corpus import read_corpus, read_documents
from factmill.llm.decontamination import find_leaks, find_unsearchable_items
from factmill.llm.jaccard_join import cluster_near_duplicates
from factmill.llm.line_dedup import remove_repeated_lines
from factmill.llm.main_text import extract_main_text
from factmill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from factmill.llm.ranked_search import LexicalIndex
from factmill.llm.secret_scan import (
    PATTERNS,
    RANDOM,
    SecretModel,
    generate_training_samples,
)
from factmill.llm.sharding import stored_size, write_shards
from factmill.llm.token_alignment import align_tokens
from factmill.llm.token_counts import count_tokens
from factmill.llm.tokenizing import TokenizerFile
from factmill.llm.url_filter import Rule, UrlModel
from factmill.llm.vector_search import nearest_by_inner_product, quantize
from factmill.sources.storage import resolve_output_root


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic and return the supporting passages.

    Labels of ``held_out`` documents are excluded from training, so they can be used for evaluation.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        stages.fit_toxicity(spark, docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            stages.is_held_out().alias("held_out"),
            "score",
            (col("score") >= stages.TOXIC_SCORE).cast("int").alias("predicted"),
            size("passages").alias("n_passages"),
            _format_spans(col("passages"), "start", "end").alias("passages"),
        )
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts by kind.

    Secret values are omitted. ``base_sha256`` covers only the pattern matches, so it is unaffected
    by model changes.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    secrets = col("secrets")
    fields = ("kind", "start", "end")
    pattern_matches = F.filter(secrets, lambda secret: secret.kind != RANDOM)

    def count_secrets(kind: str) -> Column:
        n_secrets = count_where(secrets, lambda secret: secret.kind == kind)
        return n_secrets.cast("long").alias(f"n_{kind}")

    return (
        SecretModel.fit(generate_training_samples(docs))
        .scan(docs)
        .select(
            "doc_id",
            *map(count_secrets, PATTERNS),
            sha2(_format_spans(pattern_matches, *fields), 256).alias("base_sha256"),
            _format_spans(secrets, *fields).alias("spans"),
            count_secrets(RANDOM),
        )
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    n_shards: int = 16,
) -> DataFrame:
    """Write the documents as clustered shards and return a manifest of their contents.

    Shards are balanced by bytes, as recorded in ``law``. Changing the shard count would move the
    shard boundaries, so ``grown_shard`` cannot be guaranteed and is null.
    """
    docs = read_documents(spark, data_dir)
    shards = write_shards(
        docs, f"{resolve_output_root(spark, output_dir)}/shards", dimensions, n_shards
    )
    return shards.select(
        "doc_id",
        stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def classify_page_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Allow or block each page using ``rules``, falling back to a model trained on ``url_labels``.

    The ``url_labels`` table has a ``url`` column and a boolean ``blocked`` column.
    """
    model = UrlModel.fit(read_corpus(spark, data_dir, "url_labels"))
    return model.judge(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_step: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of every ``query_step``-th embedding.

    Embeddings are quantized in steps of ``1 / scale``.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return nearest_by_inner_product(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def cluster_similar_documents(
    spark: SparkSession, data_dir: str, n: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), n, threshold
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over a context of ``limit`` tokens."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.read(tokenizer)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked item count and closest match."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    doc_leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    max_similarity = array_max("leaks.similarity")
    best_match = get(
        F.filter("leaks", lambda leak: leak.similarity == max_similarity), 0
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "similarity", "start", "end")
        ),
    )


def list_unsearchable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that are too short and common for a match to indicate a leak."""
    items = read_corpus(spark, data_dir, "benchmark")
    return find_unsearchable_items(read_documents(spark, data_dir), items)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence packing manifest for all documents."""
    return stages.pack(spark, read_documents(spark, data_dir), data_dir)


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize all documents and pack the token ids into training sequences."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(docs, TokenizerFile.read(tokenizer), capacity, end_id)
    return assemble_sequences(pack_pieces(pieces, capacity))


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenizers' output for each document and compute a digest of the aligned groups.

    The digest is empty for documents with no tokens.
    """

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    file_a, file_b = map(TokenizerFile.read, (tokenizer_a, tokenizer_b))
    aligned = align_tokens(
        read_documents(spark, data_dir), file_a, file_b, ["groups"], hash_groups
    )
    return aligned.select(
        *aligned.drop("groups").columns, col("groups").alias("groups_sha256")
    )


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    index = LexicalIndex.build(read_documents(spark, data_dir))
    return index.search(read_corpus(spark, data_dir, "benchmark"), k)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    extracted = extract_main_text(read_documents(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and spans with commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
