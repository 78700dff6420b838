"""Test language identification for held-out accuracy and against a reference forward pass."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import queries
from curbline.llm.language_id import (
    WINDOW_BYTES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    collect_tuples,
)

_LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang, None)
    for doc_id, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, _LABELLED_ROWS + make_edge_case_rows(), clashing=True),
        steps=150,
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_sample_documents(sample_dir)
    }
    predictions = queries.language_predictions(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(lang_by_id)
        and len(is_correct) > 30
        and np.mean(is_correct) >= 0.97
    )


def test_predictions_match_reference_forward_pass(model):
    text = f"{generate_text(1, 25, 'bb')} {generate_text(2, 20, 'cc')}"
    data, probs = b" " + text.encode(), 0
    for start in range(0, len(data), WINDOW_BYTES):
        window = data[start:].ljust(2 * WINDOW_BYTES)
        activations = [
            sum(tap[window[pos + k]] for k, tap in enumerate(model.taps))
            for pos in range(WINDOW_BYTES)
        ]
        exp_logits = np.exp(
            np.maximum(np.max(activations, axis=0) + model.filter_bias, 0)
            @ model.weights
            + model.bias
        )
        probs += (
            min(WINDOW_BYTES, len(data) - start)
            * exp_logits
            / exp_logits.sum()
            / len(data)
        )
    (actual,) = model.predict(pa.array([text])).to_pylist()
    assert actual == {
        "lang_pred": model.languages[probs.argmax()],
        "score": pytest.approx(probs.max(), abs=1e-5),
    }


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 40_000, 'cc')}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "cc"


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = train_language_model(
        documents(spark, (make_edge_case_rows() + _LABELLED_ROWS * 2)[::-1]), steps=150
    )
    assert np.array_equal(retrained.taps, model.taps)


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    rows_with_letters = [
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    for row in identify_languages(docs_df, model).collect():
        assert row.guess == "own guess" and 0 <= row.score <= 1
        assert (
            row.lang_pred in SYLLABLES
            if row[:4] in rows_with_letters
            else (row.lang_pred, row.score) == ("und", 0)
        )
    filtered_df = filter_by_language(docs_df, model, min_score=0, min_familiarity=0)
    assert filtered_df.columns == docs_df.columns and Counter(
        row[:4] for row in collect_tuples(filtered_df)
    ) == Counter(rows_with_letters)


def test_unseen_scripts_get_a_prediction_but_are_filtered_out(spark, model):
    unseen_texts = [
        "Сегодня хорошая погода, и мы идём гулять.",
        "الطقس جميل اليوم ونحن نذهب للتنزه",
        "今天天气很好，我们去散步。",
    ]
    known_texts = [
        generate_text(1, 50),
        generate_text(2, 4, "bb"),
        generate_text(3, 60, "cc") + " 天气 12345",
    ]
    docs_df = documents(spark, list(enumerate(unseen_texts + known_texts)))
    assert {
        lang
        for (lang,) in collect_tuples(identify_languages(docs_df, model), "lang_pred")
    } <= SYLLABLES.keys()
    assert [
        text for _, text in sorted(collect_tuples(filter_by_language(docs_df, model)))
    ] == known_texts
    assert filter_by_language(documents(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(documents(spark, []))
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "ka lo")]), untrained)
    ) == [(1, "ka lo", "und", 0.0)]
    assert collect_tuples(
        filter_by_language(documents(spark, [(1, "ka lo"), (2, "12")]), untrained)
    ) == [(1, "ka lo")]
    assert identify_languages(documents(spark, []), untrained).isEmpty()
