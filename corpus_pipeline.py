"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the columns of ``docs``, including any extra ones. Empty input produces empty output,
long texts are never truncated, and identical rows are either all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, when

from formbook.llm.decontamination import drop_contaminated
from formbook.llm.jaccard_join import drop_near_duplicates
from formbook.llm.languages import LanguageProfiles
from formbook.llm.packing import pack_documents
from formbook.llm.pretokens import resolve_tokenizer_path
from formbook.llm.queries import PACKING_VOCABULARY
from formbook.llm.repeated_lines import drop_repeated_lines
from formbook.runtime import pin, release_checkpoints
from formbook.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at or above chance level for one of the labelled languages.

    Null texts and texts without letters are dropped. Unlabelled documents are scored like any
    other. If no document is labelled, no profiles can be trained and every text containing a letter
    is kept.
    """
    profiles = LanguageProfiles.learn(docs)
    if not profiles.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(
        profiles.predict(spark, docs["text"]).score >= profiles.chance_score
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in at least ten documents, keeping the first occurrence.

    Documents left blank are dropped, and ``n_chars`` is recomputed for the other modified ones.
    Rows with no lines removed, including null and empty texts, are unchanged. The first occurrence
    is the one in the document with the lowest id, with null ids sorting first.
    """
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_dropped") == 0
    output_row = when(is_unchanged, col("original")).when(
        col("text").rlike(r"\S"), updated_row
    )
    deduplicated = drop_repeated_lines(docs, min_docs=10, keep_first=True)
    return deduplicated.select(inline(array_compact(array(output_row))))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words and rows
    with a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. A null text contributes only the end token."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = pin(stage(spark, docs, sf_dir))
        release_checkpoints(previous_docs)
    return docs
