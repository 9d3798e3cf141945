import math

import numpy as np
import pytest

from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    make_df,
    sort_rows,
)
from wattloom.llm.language import (
    KernelConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
    kernel_matrix,
    hash_ngrams,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with a 20:1 class imbalance and some unusable training rows."""
    languages = ["north"] * 600 + ["south", "east"] * 30
    rows = [
        (n, generate_text(n, 5 + n % 70, lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, generate_text(1, 9), "north"),
        (1, None, "void"),
        (2, "12", "digits"),
        (3, "a", None),
    ]
    config = KernelConfig(max_examples=120, landmarks=70)
    return fit_language_model(make_df(spark, rows + rows[:5], LABELLED_SCHEMA), config)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["kalumi", "kaluko kaluko", "раноски", "a"]
    sets = [extract_ngrams(text) for text in texts]
    expected = [[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets] for a in sets]
    features = [hash_ngrams(text.upper(), 3) for text in texts]
    assert kernel_matrix(features, features) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_ngrams_cover_entire_long_text_across_chunk_boundaries():
    long_text = "a" * ((1 << 20) - 3) + "wxyz" + "a" * 99 + "q"
    assert np.array_equal(hash_ngrams(long_text, 4), hash_ngrams("aaaawxyzaaaaq", 4))


def test_fit_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    rows = [
        (n, generate_text(n, 15, lang), lang) for n, lang in enumerate([*SYLLABLES] * 6)
    ]
    fitted = fit_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), KernelConfig(ridge=0.1)
    )
    x_train = [hash_ngrams(text, 4) for _, text, _ in rows]
    x_test = [hash_ngrams(generate_text(99, 20, lang), 4) for lang in SYLLABLES]
    targets = [
        [float(label == lang) for lang in fitted.languages] for _, _, label in rows
    ]
    dual_coef = np.linalg.solve(
        kernel_matrix(x_train, x_train) + 0.1 * np.eye(len(rows)), targets
    )
    assert fitted.regressions(x_test) == pytest.approx(
        kernel_matrix(x_test, x_train) @ dual_coef, abs=1e-4
    )


def test_predicts_language_of_unseen_texts(spark, model):
    expected = dict(enumerate([*SYLLABLES] * 40, 5_000))
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 3 + n % 200, lang)) for n, lang in expected.items()],
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == ("east", "north", "south")
    assert {row.doc_id: row.lang_pred for row in predictions} == expected
    assert all(0 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (None, "12 + 3 😀"), (4, "..."), (4, "...")]
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    assert sort_rows(predictions_df.collect()) == sort_rows(
        (n, "und", 0.0) for n, _ in rows
    )


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    texts = [
        generate_text(1, 40),
        generate_text(2, 40, "south"),
        "這是一段沒有學過的文字" * 3,
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    assert (
        filter_by_language(docs, model).collect() == docs.filter("doc_id < 2").collect()
    )
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["south"]).collect()
    ] == [1]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    docs = make_documents_df(spark, [(1, "some words"), (2, "123")])
    assert sort_rows(identify_languages(docs, empty_model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
