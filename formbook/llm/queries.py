"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from formbook.llm.decontamination import flag_contaminated
from formbook.llm.html_text import extract_text
from formbook.llm.jaccard_join import cluster_near_duplicates
from formbook.llm.languages import LanguageProfiles
from formbook.llm.near_vectors import find_near_duplicate_vectors
from formbook.llm.packing import pack_documents
from formbook.llm.pretokens import resolve_tokenizer_path
from formbook.llm.repeated_lines import drop_repeated_lines
from formbook.llm.repeated_passages import drop_repeated_passages
from formbook.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from formbook.llm.token_counts import count_tokens
from formbook.sources.tables import read_table

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_LIMIT = 4096


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across documents and report per-document results."""
    deduped = drop_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduped.selectExpr(
        "doc_id",
        "repeated_words > 0 AS has_repeats",
        "repeated_words",
        "removed_words",
        "n_words",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS spans",
        "sha2(text, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the kept text's digest."""
    deduped = drop_repeated_lines(read_table(spark, data_dir, "documents"), min_docs=10)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for known kinds, and spans for all."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = LanguageProfiles.learn(docs.filter(~held_out)).predict(
        spark, col("text")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and kept flag at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to an offset in a 2048-token training sequence."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
