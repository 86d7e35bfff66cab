"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The classifier is fitted in one task, on
a bounded stratified sample with an equal quota per language, and its sparse weights are broadcast.
Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.documents import uniform, sanitize_text, with_computed_columns
from basketworks.llm.ftrl import FtrlClassifier, fit_temperature, softmax
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

UNDETERMINED = "und"
FEATURE_BITS = 17
LONGEST_NGRAM = 3
SAMPLE_SIZE = 10_000
# The model has at most one weight per feature and language, so this bounds the broadcast size.
MAX_LANGUAGES = 512

_FEATURES = 1 << FEATURE_BITS
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FRACTION = 0.15
# A language with fewer texts than this needs them all for training.
_MIN_ROWS_FOR_HOLDOUT = 10
# Small samples are trained for several epochs, until about this many examples have been seen.
_WANTED_VISITS, _MAX_EPOCHS = 2_000, 20
_EXCERPT_CHARACTERS = 8, 160


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter tables by code point. Anything but a letter or mark folds to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    folded = np.where(is_letter, characters, " ")
    uppercase = np.flatnonzero(is_letter & np.strings.isupper(characters))
    folded[uppercase] = [chr(code).lower()[0] for code in uppercase]
    marks = [
        code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"
    ]
    folded[marks] = characters[marks]
    return folded.view(np.uint32), is_letter


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts, or empty arrays if it has no letters.

    Case is ignored, and each run of separators between words is collapsed to one space.
    """
    fold_table, is_letter = _build_char_tables()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    if not is_letter.take(code_points).any():
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    folded = fold_table.take(code_points)
    in_word = folded != ord(" ")
    folded = folded[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
    hashes_by_order = [folded * _HASH_MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        hashes_by_order.append(
            (hashes_by_order[-1][:-1] ^ folded[shift:]) * _HASH_MULTIPLIER
        )
    hashes = np.concatenate(hashes_by_order) >> (32 - FEATURE_BITS)
    hashes.sort()
    offsets = np.flatnonzero(
        np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    )
    return hashes[offsets[:-1]].astype(np.intp), offsets[1:] - offsets[:-1]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF weights, using sublinear term frequency."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (math.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model. Stores only non-zero weights, by flat index into the feature x language matrix."""

    languages: tuple[str, ...]
    idf: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    temperature: float

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros((_FEATURES, len(self.languages)), np.float32)
        table.put(self.places, self.weights)
        return table

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, breaking ties alphabetically."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return predictions, scores
        logits = np.zeros((len(texts), len(self.languages)))
        has_features = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            features, values = tf_idf(text, self.idf)
            logits[i], has_features[i] = (
                values @ self._table.take(features, axis=0),
                len(features) > 0,
            )
        probabilities = softmax(logits[has_features] / self.temperature)
        predictions[has_features] = np.array(self.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_features] = probabilities.max(axis=1)
        return predictions, scores


def _inverse_document_frequencies(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        doc_counts = np.zeros(_FEATURES, np.int64)
        for (text,) in iter_rows(batches):
            doc_counts[ngram_counts(text)[0]] += 1
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    counts = (
        map_batches(texts, count_doc_frequencies, "feature long, holders long")
        .groupBy("feature")
        .sum("holders")
    )
    features, sums = (column.to_numpy() for column in counts.toArrow().columns)
    frequencies = np.bincount(features, sums, _FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _build_training_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Build a single-partition stratified sample: training rows reordered for each epoch, then calibration rows."""
    quota = sample_size / len(lang_counts)
    lang_count = F.create_map(
        *(F.lit(part) for entry in lang_counts.items() for part in entry)
    )[F.col("lang")]
    candidates = labelled.withColumn(
        "draw", uniform("doc_id", "text") * lang_count
    ).filter(F.col("draw") < quota)
    sample = (
        candidates.repartition(1)
        .sortWithinPartitions("draw", "lang")
        .limit(sample_size)
    )

    epochs = min(
        math.ceil(
            _WANTED_VISITS / sum(min(count, quota) for count in lang_counts.values())
        ),
        _MAX_EPOCHS,
    )
    # Split on a hash of the text so that duplicates can't leak between training and calibration.
    is_holdout = (lang_count >= _MIN_ROWS_FOR_HOLDOUT) & (
        uniform("text") < _CALIBRATION_FRACTION
    )
    epoch_ids = F.when(is_holdout, F.array(F.lit(epochs))).otherwise(
        F.sequence(F.lit(0), F.lit(epochs - 1))
    )
    examples = sample.select(
        "text", "lang", "draw", F.explode(epoch_ids).alias("epoch")
    )
    ordered = examples.sortWithinPartitions(
        "epoch", F.xxhash64("draw", "epoch"), "lang"
    )
    return ordered.select("text", "lang", (F.col("epoch") == epochs).alias("held_back"))


def _train_classifier(
    languages: tuple[str, ...], idf: np.ndarray, l1: float, l2: float, lessons: Batches
) -> Iterator[Columns]:
    """Train and calibrate the classifier, augmenting each text with a random excerpt to handle short inputs."""
    classifier = FtrlClassifier(_FEATURES, len(languages), l1, l2)
    rng = np.random.default_rng(0)
    get_final_weights = cache(classifier.weights)
    logits, labels = [], []
    for text, language, is_holdout in iter_rows(lessons):
        length = int(math.exp(rng.uniform(*np.log(_EXCERPT_CHARACTERS))))
        start = rng.integers(max(len(text) - length, 0) + 1)
        for features, values in (
            tf_idf(text, idf),
            tf_idf(text[start : start + length], idf),
        ):
            if len(features) and is_holdout:
                logits.append(values @ get_final_weights()[features])
                labels.append(languages.index(language))
            elif len(features):
                classifier.learn(features, values, languages.index(language))
    indices = np.flatnonzero(get_final_weights())
    yield [indices], [get_final_weights().take(indices)], [
        fit_temperature(np.array(logits, float), np.array(labels))
    ]


def fit_language_classifier(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, l1: float = 0.02, l2: float = 0.01
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``. Unlabelled rows are skipped; duplicate rows all count.

    The classifier sees at most ``sample_size`` rows, sampled by hash so that the fit is reproducible.
    With no labelled rows, the model has no languages and predicts every text as undetermined.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", sanitize_text(), F.col("lang").cast("string")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageClassifier(
            (), np.ones(_FEATURES, np.float32), np.zeros(0, int), np.zeros(0), 1.0
        )

    idf = _inverse_document_frequencies(
        labelled.select("text"), sum(lang_counts.values())
    )
    train = partial(_train_classifier, tuple(lang_counts), idf, l1, l2)
    schema = "places array<long>, weights array<float>, temperature double"
    fitted = map_batches(
        _build_training_sample(labelled, lang_counts, sample_size), train, schema
    ).toArrow()
    indices, weights = (
        fitted[name][0].values.to_numpy() for name in ("places", "weights")
    )
    return LanguageClassifier(
        tuple(lang_counts), idf, indices, weights, fitted["temperature"][0].as_py()
    )


def _predict(model: Broadcast, texts: pa.Array) -> Columns:
    return model.value.predict(texts.to_pylist())


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, using only the text.

    A text that is null or has no letters gets ``und`` with a score of 0. Any other text gets one of
    the model's languages, with ties broken alphabetically. Duplicate rows get the same prediction.
    """
    predict = partial(_predict, docs.sparkSession.sparkContext.broadcast(model))
    return with_computed_columns(docs, predict, "lang_pred string, score double")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    By default that language must be as likely as all others combined. Texts without letters are
    always dropped, and a model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "row.*"
    )
