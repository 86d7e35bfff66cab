"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from basketworks.llm import queries
from basketworks.llm.ftrl import FtrlClassifier, fit_temperature, softmax
from basketworks.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_by_language_confidence,
    ngram_counts,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_words
from tests.support import rows

SYLLABLES = {
    "aa": "ka ri to mu ne sa",
    "bb": "ka ri sch ung ei ber",
    "cc": "да ли ко му",
    "dd": "कि मा रे सु",
}
LANGUAGE_COLUMN_DDL = ", lang string"


def make_labelled_records(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, " ".join(generate_words(seed, num_words, syllables)), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


TRAINING_RECORDS = [
    *make_labelled_records(range(150), 30),
    (None, None, "aa"),
    (1, "12 34", "bb"),
    (2, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_classifier(
        documents(spark, TRAINING_RECORDS, LANGUAGE_COLUMN_DDL), sample_size=300
    )


def test_classifies_held_out_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(rows(queries.read_documents(spark, data_dir), "doc_id", "lang"))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_single_word_scores_are_calibrated(model):
    _, texts, labels = zip(*make_labelled_records(range(1000, 1500), 1))
    predictions, scores = model.predict(list(texts))
    assert 0.9 < np.mean(predictions == np.array(labels)) < 1
    assert scores.mean() == pytest.approx(
        np.mean(predictions == np.array(labels)), abs=0.03
    )


def test_document_frequencies_include_rows_outside_training_sample(model):
    features = [
        ngram_counts(text or "")[0]
        for _, text, language in TRAINING_RECORDS
        if language
    ]
    doc_frequencies = np.bincount(np.concatenate(features), minlength=len(model.idf))
    assert np.allclose(
        model.idf, 1 + np.log((1 + len(features)) / (1 + doc_frequencies))
    )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = fit_language_classifier(
        documents(spark, TRAINING_RECORDS[::-1], LANGUAGE_COLUMN_DDL).repartition(3),
        sample_size=300,
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_only_texts_without_letters_are_undetermined(spark, model):
    records = [*EDGE_CASE_ROWS, (30, "12 345 !!! 😀"), (31, "\u0301"), (32, "七")]
    predictions = (
        identify_languages(documents(spark, records), model)
        .select("text", "lang_pred", "score")
        .collect()
    )
    assert len(predictions) == len(records)
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0.25 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_drops_low_confidence_texts_and_preserves_other_rows(spark, model):
    docs = documents(
        spark,
        [
            (1, "tomu nesa muto"),
            (1, "tomu nesa muto"),
            (2, "七転び八起き"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id") == [(1,), (1,)]


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_classifier_handles_zero_or_one_training_language(spark, training, expected):
    classifier = fit_language_classifier(
        documents(spark, training, LANGUAGE_COLUMN_DDL)
    )
    docs = documents(spark, [(1, "a"), (2, "3")])
    assert rows(
        identify_languages(docs, classifier), "doc_id", "lang_pred", "score"
    ) == [(1, *expected), (2, "und", 0)]
    assert rows(filter_by_language_confidence(docs, classifier), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), classifier).isEmpty()


def test_l1_penalty_keeps_uninformative_feature_weights_at_zero():
    rng = np.random.default_rng(0)
    classifier = FtrlClassifier(200, 2, l1=1.0, l2=0.1)
    for label in rng.integers(2, size=500):
        classifier.learn(
            np.array([label, rng.integers(2, 200)]), np.ones(2, np.float32), label
        )
    assert np.flatnonzero(classifier.weights().any(axis=1)).tolist() == [0, 1]
    assert classifier.weights()[:2].argmax(axis=1).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
