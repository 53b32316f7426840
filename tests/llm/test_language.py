import random

import numpy as np
import pytest

from farehouse.llm.language import fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_conflicting_columns,
)


def make_labelled_documents(seed: int, docs_per_language: int) -> list[dict]:
    rng = random.Random(seed)
    languages = [*SYLLABLES] * docs_per_language
    return [
        {"text": prose(rng, rng.randint(4, 80), lang), "lang": lang}
        for lang in languages
    ]


def predict(spark, model, texts) -> list:
    predictions = (
        make_documents(spark, texts).select("doc_id", model.predict("text")).collect()
    )
    return [pred for _, pred in sorted(predictions)]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(5, 120)
    rows += [rows[0]] * 200 + [
        {"text": text, "lang": "zz"} for text in EDGE_CASE_TEXTS[:4]
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, "no label"]), "label draw rank score"
    )
    return fit_language_model(docs, max_examples=240, landmarks=48)


def test_predicts_language_of_held_out_texts(spark, model):
    held_out = make_labelled_documents(6, 60)
    noisy_texts = [row["text"].upper().replace(" ", "!! | ") for row in held_out]
    predictions = predict(spark, model, [row["text"] for row in held_out])
    assert model.languages == list(SYLLABLES)
    assert [pred.lang for pred in predictions] == [row["lang"] for row in held_out]
    assert all(0.4 < pred.score <= 1 for pred in predictions)
    assert predict(spark, model, noisy_texts) == predictions


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(7)
    mixed_text = "ka " * 50_000 + prose(rng, 2000, "cc")
    *edge_cases, unknown_lang, mixed_lang = predict(
        spark, model, [*EDGE_CASE_TEXTS, "это другой язык", mixed_text]
    )
    assert edge_cases[:4] == [("und", 0.0)] * 4
    assert all(
        pred.lang in SYLLABLES and 0 <= pred.score <= 1 for pred in edge_cases[4:]
    )
    assert unknown_lang.score < 0.1 and mixed_lang.lang == "cc"


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = make_labelled_documents(8, 6)
    texts = [row["text"] for row in make_labelled_documents(9, 4)]

    def kernel(left: str, right: str) -> float:
        a, b = (
            {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
            for text in (f" {left} ", f" {right} ")
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    gram = np.array([[kernel(a["text"], b["text"]) for b in rows] for a in rows])
    one_hot_labels = np.array(
        [[row["lang"] == lang for lang in SYLLABLES] for row in rows]
    )
    dual_coef = np.linalg.solve(gram + 0.1 * np.eye(len(rows)), one_hot_labels)
    scores = (
        np.array([[kernel(text, row["text"]) for row in rows] for text in texts])
        @ dual_coef
    )

    predictions = predict(
        spark, fit_language_model(make_documents(spark, rows), ridge=0.1), texts
    )
    assert [pred.lang for pred in predictions] == [
        list(SYLLABLES)[i] for i in scores.argmax(1)
    ]
    assert [pred.score for pred in predictions] == pytest.approx(
        scores.max(1).clip(0, 1), abs=0.01
    )


def test_handles_empty_and_single_example_training_sets(spark):
    assert predict(spark, fit_language_model(make_documents(spark, [])), ["kara"]) == [
        ("und", 0.0)
    ]
    one_doc_model = fit_language_model(
        make_documents(spark, [{"text": "k", "lang": "aa"}])
    )
    assert [pred.lang for pred in predict(spark, one_doc_model, ["zzz", None])] == [
        "aa",
        "und",
    ]
    assert predict(spark, one_doc_model, []) == []


def test_learns_every_language_despite_null_ids_and_duplicates(spark):
    rng = random.Random(23)
    null_id_rows = [
        {"doc_id": None, "text": prose(rng, 40, "aa"), "lang": "aa"} for _ in range(600)
    ]
    duplicates = [{"doc_id": 1, "text": prose(rng, 40, "bb"), "lang": "bb"}] * 600
    model = fit_language_model(
        make_documents(spark, null_id_rows + duplicates), max_examples=10
    )
    predictions = predict(spark, model, [prose(rng, 40, "aa"), prose(rng, 40, "bb")])
    assert [pred.lang for pred in predictions] == ["aa", "bb"]
