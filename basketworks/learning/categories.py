"""Train a classifier on the curated taxonomy to suggest categories for products missing from it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.learning.outcome import ALL_TERMS, ModelResult, build_and_log_result
from basketworks.operators.prepare import (
    DEFAULT_CATEGORY,
    deduplicate_taxonomy,
    find_unmatched_names,
)
from basketworks.operators.ranking import add_row_numbers
from basketworks.sources.scratch import materialize_observed

# The newest 1/TEST_SHARE of the entries form the test set, as a proxy for future products.
TEST_SHARE = 5
# Names start with the product type, so the leading bigram is repeated this many times.
LEADING_BIGRAM_WEIGHT = 3

_LABELS = ("category", "sub_category")


def _extract_terms(name: Column) -> Column:
    """Tokenize a name into unigrams, bigrams and an upweighted leading bigram."""
    words = F.split(name, " ")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat_ws(" ", a, b, F.lit("")),
    )
    leading_bigram = F.concat(F.lit(" "), F.substring_index(name, " ", 2))
    return F.concat(
        words, bigrams, F.array_repeat(leading_bigram, LEADING_BIGRAM_WEIGHT)
    )


def _split_names(export: DataFrame, taxonomy: DataFrame) -> DataFrame:
    entries = deduplicate_taxonomy(taxonomy).withColumnRenamed(
        "product_category", "category"
    )
    ranked_entries = add_row_numbers(entries, [F.desc("entry_no")], "age")
    is_test = F.col("age") * TEST_SHARE <= ranked_entries.agg(F.count("*")).scalar()
    labelled_names = ranked_entries.select(
        "normalized_name",
        F.when(is_test, "test").otherwise("train").alias("split"),
        *_LABELS,
    )
    unmatched_names = find_unmatched_names(export, taxonomy).withColumn(
        "split", F.lit("unlisted")
    )
    return labelled_names.unionByName(unmatched_names, allowMissingColumns=True)


def _classify(names: DataFrame) -> DataFrame:
    """Fit naive Bayes on the training split, then add the predicted label array and its confidence."""
    examples = names.withColumns(
        {
            "terms": _extract_terms(F.col("normalized_name")),
            "labels": F.to_json(F.array(*_LABELS)),
        }
    )
    stages = [
        StringIndexer(inputCol="labels", outputCol="label"),
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=ALL_TERMS),
        NaiveBayes(smoothing=0.5),
    ]
    indexer, vectorizer, classifier = (
        Pipeline(stages=stages).fit(examples.filter("split = 'train'")).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labelsArray[0]
    )
    return label_decoder.transform(
        classifier.transform(vectorizer.transform(examples))
    ).withColumns(
        {
            "predicted": F.from_json("predicted", "array<string>"),
            "confidence": F.array_max(vector_to_array("probability")),
        }
    )


def predict_categories(export: DataFrame, taxonomy: DataFrame) -> ModelResult:
    """Predict the category and sub-category of each taxonomy entry and unmatched product from its name.

    The metric is test accuracy, where a prediction is correct only if both labels match.
    """
    names, observed = materialize_observed(
        _split_names(export, taxonomy), listed=F.count("category")
    )
    if observed["listed"]:
        classified_df = _classify(names)
    else:
        classified_df = names.withColumns(
            {"predicted": F.lit([DEFAULT_CATEGORY] * 2), "confidence": F.lit(0.0)}
        )
    prediction_cols = [
        F.col("predicted")[index].alias(f"predicted_{label}")
        for index, label in enumerate(_LABELS)
    ]
    is_correct = (F.col("predicted") == F.array(*_LABELS)).cast("int")
    test_metrics = (
        classified_df.filter("split = 'test'")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    predictions = classified_df.select(*names.columns, *prediction_cols, "confidence")
    return build_and_log_result(
        "product categories",
        predictions,
        test_entries=test_metrics[0],
        test_accuracy=test_metrics[1],
    )
