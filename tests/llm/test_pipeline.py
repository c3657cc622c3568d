import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from formbook.llm.repeated_passages import drop_repeated_passages
from formbook.runtime import BROADCAST_BYTES, pin
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    collect_sorted_tuples,
)

FOOTER, ITEM = prose(100, 6), prose(101, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = documents(spark, [(0, ITEM), (1, None)], "item_id")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_labelled_documents(spark, rows):
    language = when(col("doc_id") < 12, "xx")
    return documents(spark, rows).withColumns(
        {"lang": language, "n_chars": length("text")}
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [(n, f"{prose(n, 100)}\n{FOOTER}") for n in range(12)]
    rows += [(12, prose(12, 50_000)), *[(13, prose(13, 40))] * 2, (None, prose(14, 40))]
    rows += [
        (20, None),
        (21, ""),
        (22, "12 34"),
        (23, "совсем другой язык"),
        (30, FOOTER),
    ]
    rows += [
        (40, replace_random_words(prose(5, 100), 1, seed=1)),
        (50, f"{prose(50, 80)} {ITEM}"),
    ]
    input_docs = docs = make_labelled_documents(spark, rows)
    dropped_ids_by_stage = [{20, 21, 22, 23}, {30}, {40}, {50}]
    remaining_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs = pin(stage(spark, docs, folder))
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in dropped_ids
        ]
        assert docs.dtypes == input_docs.dtypes
        assert [
            row[0] for row in collect_sorted_tuples(docs.select("doc_id"))
        ] == sorted(remaining_ids, key=repr)

    assert collect_sorted_tuples(
        docs.filter(col("text").contains(FOOTER)).select("doc_id")
    ) == [(0,)]
    assert docs.filter("n_chars != length(text) OR original != 'original'").isEmpty()
    input_docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(packed)


@pytest.mark.parametrize(
    "step",
    [
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_near_duplicates,
        corpus_pipeline.remove_benchmark_leaks,
        lambda spark, docs, folder: drop_repeated_passages(docs, min_words=30),
    ],
    ids=["lines", "near duplicates", "leaks", "passages"],
)
def test_results_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, folder, step, set_conf
):
    rows = [(n, f"{ITEM}\n{prose(n // 2, 40)} x{n}") for n in range(300)]
    rows += [(n, prose(n, 40)) for n in range(290, 600)] + [(None, ITEM), (None, None)]
    docs = make_labelled_documents(spark, rows)
    broadcast_result = collect_sorted_tuples(step(spark, docs, folder))
    set_conf(BROADCAST_BYTES, "4096")
    assert collect_sorted_tuples(step(spark, docs, folder)) == broadcast_result


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark, folder):
    docs = make_labelled_documents(spark, [(20, "words"), (21, "123"), (22, None)])
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert collect_sorted_tuples(filtered_docs.select("doc_id")) == [(20,)]


def test_empty_input_returns_no_rows(spark, folder):
    make_labelled_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
