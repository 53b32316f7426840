import random

import pytest

import corpus_pipeline
from farehouse.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    rng = random.Random(22)
    rows = [
        {"doc_id": i, "text": prose(rng, 80, lang), "lang": lang, "source": source}
        for i, (lang, source) in enumerate(
            zip([*SYLLABLES] * 40, ["a", "b", "b", None] * 30)
        )
    ]
    # This is a fake credential for the test.
    rows[0]["text"] += " password=hunter2hunter2"
    rows[4]["text"] = prose(rng, 3000, "bb")
    rows += [rows[1], rows[2] | {"doc_id": 200}]
    rows += [rows[3] | {"doc_id": 201, "text": rows[3]["text"] + " kara", "lang": None}]
    unknown_lang_texts = [*EDGE_CASE_TEXTS[:4], "это другой язык"]
    rows += [
        {"doc_id": 300 + i, "text": text} for i, text in enumerate(unknown_lang_texts)
    ]

    docs = with_conflicting_columns(
        make_documents(spark, rows), "score kept size taken length piece"
    )
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
    return outputs


def test_language_id_drops_only_unknown_languages(results):
    assert [row.doc_id for row in results["language_id"]] == [
        0,
        1,
        *range(1, 120),
        200,
        201,
    ]


def test_near_dedup_keeps_one_document_per_group(results):
    assert [row.doc_id for row in results["near_dedup"]] == list(range(120))


def test_secret_scan_redacts_secrets_and_preserves_other_rows(results):
    redacted, *others = results["secret_scan"]
    assert redacted.text.endswith(" password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert others == results["near_dedup"][1:]


def test_source_mix_meets_targets_without_splitting_documents(results):
    def count_words(stage: str, *sources: str | None) -> int:
        return sum(
            len(row.text.split()) for row in results[stage] if row.source in sources
        )

    assert set(results["source_mix"]) <= set(results["secret_scan"])
    assert count_words("source_mix", None) == pytest.approx(
        2 * count_words("secret_scan", None), abs=80
    )
    assert count_words("source_mix", "b") < count_words("secret_scan", "b")
    all_sources = ("a", "b", None)
    expected = 1.5 * count_words("secret_scan", *all_sources)
    assert count_words("source_mix", *all_sources) == pytest.approx(expected, rel=0.1)


def test_every_mixed_row_is_packed(results):
    packed_doc_ids = [
        row.doc_id for row in results["best_fit_packing"] if row.piece == 0
    ]
    assert packed_doc_ids == [row.doc_id for row in results["source_mix"]]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
