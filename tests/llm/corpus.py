"""Small test corpora and helpers. All generated prose consists of synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "original",
    "text_hash",
    "lines",
    "dropped",
    "size",
    "n",
    "score",
    "piece",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "  two  Words \t\r\n",
    "a\u00a0  b\u3000 c\u0085 d▁ e ▁f\x00 g\x1f h\x0b\x0ci",
    "İstanbul ß É é 漢字 かな 😀 👩\u200d🚀 isn't 3.14",
    "x <|endoftext|> y<|endoftext|><s> </s> <| |> z ",
]


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "bakedilnor")
    return " ".join(
        f"q{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(id, text)`` rows, plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        list(rows), f"{key} long, {text_col} string"
    ).repartition(3)
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).cache()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
