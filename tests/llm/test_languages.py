import numpy as np
import pytest
from pyspark.sql.functions import col

from formbook.llm import queries
from formbook.llm.languages import LanguageProfiles
from formbook.sources.tables import read_table
from tests.llm.corpus import documents, collect_sorted_tuples


def learn(spark, examples) -> LanguageProfiles:
    return LanguageProfiles.learn(
        spark.createDataFrame(examples, "text string, lang string")
    )


def predict_languages(
    spark, profiles: LanguageProfiles, texts
) -> list[tuple[str, float]]:
    docs = documents(spark, enumerate(texts))
    rows = docs.select("doc_id", profiles.predict(spark, col("text"))).collect()
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    result = queries.language_id(spark, sample_dir)
    scored_docs = docs.join(result, "doc_id")
    held_out = scored_docs.where("held_out").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.score.between(0, 1).all()

    mislabelled_docs = scored_docs.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    mislabelled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_result = queries.language_id(spark, str(tmp_path))
    assert collect_sorted_tuples(rerun_result.drop("score")) == collect_sorted_tuples(
        result.drop("score")
    )


def test_score_approximates_trigram_cosine_similarity(spark):
    profiles = learn(spark, [("abcdefgh", "xx")])
    scores = [
        score
        for _, score in predict_languages(
            spark, profiles, ["ABCDEFGH!", "abcdwxyz", "hgfedcba"]
        )
    ]
    np.testing.assert_allclose(scores, [1, 3 / 8, 0], atol=profiles.chance_score)


def test_handles_edge_case_texts(spark):
    examples = [
        ("привет мир", "ru"),
        ("hello", "en"),
        (None, "en"),
        ("x", None),
        ("12", "zz"),
    ]
    texts = [None, "", "12 + 3 😀", "ПРИВЕТ", "1 " * 400_000 + "мир", "hello", "hello"]
    result = predict_languages(spark, learn(spark, examples), texts)
    assert result[:3] == [("und", 0.0)] * 3
    assert [language for language, _ in result[3:]] == ["ru", "ru", "en", "en"]


def test_prediction_is_independent_of_alphabets_in_other_rows(spark):
    ideographs = "".join(map(chr, range(0x4E00, 0x9FA0)))
    profiles = learn(spark, [("hello world", "en"), (ideographs, "zh")])
    ((_, baseline_score),) = predict_languages(spark, profiles, ["hello there"])
    mixed_predictions = predict_languages(
        spark, profiles, ["hello there", *[ideographs] * 8]
    )
    assert mixed_predictions == [
        ("en", pytest.approx(baseline_score)),
        *[("zh", pytest.approx(1))] * 8,
    ]


def test_ties_are_broken_alphabetically(spark):
    profiles = learn(spark, [("same", "bb"), ("same", "aa")])
    assert predict_languages(spark, profiles, ["same"]) == [("aa", pytest.approx(1))]


def test_handles_empty_training_and_prediction_inputs(spark):
    assert predict_languages(spark, learn(spark, []), ["hello"]) == [("und", 0.0)]
    assert predict_languages(spark, learn(spark, [("hello", "en")]), []) == []
