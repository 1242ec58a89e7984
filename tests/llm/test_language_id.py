"""Test language identification on held-out texts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.data import collect_sorted_tuples
from wagemill.llm import jobs
from wagemill.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, random_text(rng, 60, lang), lang)
        for lang in [*SYLLABLES, "en", "en"] * 15
    ]
    rows += [
        (1, "καλημέρα κόσμε", "el"),
        (2, None, "xx"),
        (3, "123", "yy"),
        (4, "unlabelled"),
    ]
    return train_language_model(
        with_conflicting_columns(create_df(spark, rows + rows[:9])), examples=20
    )


def test_model_classifies_family_before_language(model):
    assert dict(
        zip(
            model.families.choices,
            (classifier.choices for classifier in model.languages),
        )
    ) == {"Germanic": ["de", "en"], "only el": ["el"], "Romance": ["es", "fr"]}
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 1, 0, 1]


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(2)
    cases = [
        (random_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in (5, 20, 400)
    ]
    cases += [
        (f"{random_text(rng, 20_000, 'fr')} {random_text(rng, 200_000, 'de')}", "de"),
        ("ΚΌΣΜΕ", "el"),
    ]
    cases += [(None, "und"), ("", "und"), ("12 + ½ = ?", "und"), cases[0]]
    rows = [(doc_id, text, "misleading") for doc_id, (text, _) in enumerate(cases)]
    actual = collect_sorted_tuples(
        identify_languages(create_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in actual] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.3 < score <= 1 for _, lang, score in actual
    )


def test_drops_only_texts_matching_no_known_language(spark, model):
    text = random_text(random.Random(3), 10, "es")
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (1, "ბ"),
        (None, "ბ"),
        (2, None),
        (3, "42"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    identified_df = drop_unidentified(docs, model, min_score=0.6)
    assert (
        identified_df.columns == docs.columns
        and collect_sorted_tuples(identified_df, "doc_id", "text") == rows[:3]
    )


def test_untrained_model_predicts_und_and_keeps_texts_with_letters(spark):
    untrained_model = train_language_model(create_df(spark, []))
    docs = create_df(spark, [(1, "a"), (2, "?")])
    assert collect_sorted_tuples(
        identify_languages(docs, untrained_model), "lang_pred"
    ) == [("und",), ("und",)]
    assert collect_sorted_tuples(
        drop_unidentified(docs, untrained_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(create_df(spark, []), untrained_model).isEmpty()


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    path = sample_dir / "sf0.01" / "documents.parquet"
    masked_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    docs = spark.read.parquet(str(path)).selectExpr("doc_id", "text", masked_lang_expr)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = {
        row["doc_id"]: row["lang"] for row in pq.read_table(path).to_pylist()
    }
    actual = collect_sorted_tuples(jobs.document_languages(spark, str(tmp_path)))
    is_correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert (
        len(actual) == len(true_labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 0
    )
    assert "hidden" not in {lang for _, _, lang, _ in actual}
