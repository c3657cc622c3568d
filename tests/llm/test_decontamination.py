from formbook.llm import queries
from formbook.llm.decontamination import drop_contaminated, flag_contaminated
from formbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    collect_sorted_tuples,
)

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the old mill by the river. "
    "How much farther than {5} does {6} have to walk to get there?"
).format
BENCHMARK_ITEM = QUESTION_TEMPLATE("Tom", "Ann", 12, 5, "miles", "Ann", "Tom")
PASSAGE = prose(1, 40)


def collect_contamination_flags(spark, texts, items=(BENCHMARK_ITEM, PASSAGE)) -> list:
    benchmark_df = documents(spark, enumerate(items), key="item_id")
    return sorted(
        flag_contaminated(documents(spark, enumerate(texts)), benchmark_df).collect()
    )


def test_flags_copies_and_reparameterised_questions(spark, either_size):
    texts = [
        f"{prose(2, 100_000)}\n{BENCHMARK_ITEM} {prose(3, 50)}",
        BENCHMARK_ITEM.upper().replace(" ", " ** "),
        BENCHMARK_ITEM.lower(),
        QUESTION_TEMPLATE(
            "Mary Jane", "Li", "1,200.5", "twenty-five", "km", "Li", "Mary Jane"
        ),
        QUESTION_TEMPLATE("Ola", "Ann", 7, 5, "furlongs", "Ann", "Ola"),
        replace_random_words(PASSAGE, 1, seed=1),
        " ".join(PASSAGE.split()[10:23]),
    ]
    result = collect_contamination_flags(spark, texts)
    assert [row.item_id for row in result] == [0, 0, 0, 0, 0, 1, 1]
    assert [row.matched_words for row in result[:5]] == [
        len(BENCHMARK_ITEM.split())
    ] * 5
    assert [row.changed_slots for row in result] == [0, 0, 0, 8, 5, 0, 0]


def test_ignores_inconsistent_slots_and_short_overlaps(spark):
    texts = [
        QUESTION_TEMPLATE("Ola", "Li", 7, 3, "km", "Kim", "Max").replace(
            "have to walk", "go"
        ),
        QUESTION_TEMPLATE("Ola", "Ola", 7, 3, "km", "Ola", "Ola").replace(
            "have to walk", "go"
        ),
        " ".join(PASSAGE.split()[10:22]),
        " ".join(sorted(PASSAGE.split())),
        "Tom 1 km Ann 2 km " * 20,
        *EDGE_CASE_TEXTS,
    ]
    assert {row[1:] for row in collect_contamination_flags(spark, texts)} == {
        (False, 0, None, 0, 0)
    }


def test_counts_matched_words_once_for_repeated_item(spark):
    (row,) = collect_contamination_flags(spark, [f"{PASSAGE} " * 3000])
    assert (row.n_items, row.matched_words) == (1, 40)


def test_handles_edge_case_items_and_ties(spark):
    items = [None, "", "too short to tell", PASSAGE, PASSAGE, prose(5, 9)]
    result = collect_contamination_flags(
        spark, [PASSAGE, "too short to tell", prose(5, 30), None], items
    )
    assert [(row.n_items, row.item_id) for row in result] == [
        (2, 3),
        (0, None),
        (1, 5),
        (0, None),
    ]


def test_evaluates_rows_with_duplicate_or_null_ids_independently(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, "fine"),
            (None, BENCHMARK_ITEM),
            (None, "fine"),
        ],
    )
    benchmark_df = documents(
        spark, [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)], key="item_id"
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(docs_df.filter("text = 'fine'"))
    assert (
        collect_sorted_tuples(
            flag_contaminated(docs_df, benchmark_df).select("n_items")
        )
        == [(0,)] * 2 + [(1,)] * 3
    )


def test_empty_tables(spark):
    assert collect_contamination_flags(spark, []) == []
    assert [
        row.contaminated
        for row in collect_contamination_flags(spark, [BENCHMARK_ITEM], items=[])
    ] == [False]


def test_sample_matches_brute_force_13_gram_search(spark, sample_dir):
    def get_ngrams(text: str) -> set:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items, docs = (
        read_table(spark, sample_dir, t).collect() for t in ("benchmark", "documents")
    )
    benchmark_ngrams = set().union(*(get_ngrams(item.text) for item in items))
    flagged = (
        queries.benchmark_decontamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged} == {
        d.doc_id for d in docs if get_ngrams(d.text) & benchmark_ngrams
    }
