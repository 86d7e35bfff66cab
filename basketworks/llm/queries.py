"""Predefined queries over a directory containing the Parquet tables ``documents`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.documents import document_id, in_fold
from basketworks.llm.grace_dedup import mark_exact_duplicates
from basketworks.llm.language_id import fit_language_classifier, identify_languages
from basketworks.llm.lm_scoring import score_documents
from basketworks.llm.mixing import sample_mixture, count_document_tokens
from basketworks.llm.multi_index import MultiIndex, filter_valid_vectors
from basketworks.llm.near_dedup import mark_near_duplicates
from basketworks.llm.packing import split_documents, pack_pieces
from basketworks.llm.token_records import read_records, write_records
from basketworks.llm.tokenizing import Encoder, resolve_tokenizer_path
from basketworks.llm.unigram_counts import UnigramModel, count_tokens
from basketworks.sources.scratch import scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_training_encoder(spark: SparkSession) -> Encoder:
    """Load the byte-level tokenizer used for mixture budgets and sequence packing."""
    return Encoder.from_file(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces = split_documents(docs, load_training_encoder(docs.sparkSession))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, with recall measured on a sample of those queries."""
    vectors = filter_valid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    index = MultiIndex.build(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    calibration = index.calibrate(queries, count=5)
    return index.search(queries, 5, calibration.candidates).withColumn(
        "sample_recall", F.lit(calibration.recall)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(
        read_documents(spark, data_dir).select(document_id(), "text"), model
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard similarity threshold of 0.85."""
    return mark_near_duplicates(read_documents(spark, data_dir), threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from classifier training."""
    docs = read_documents(spark, data_dir).select(
        document_id(), in_fold(1, 3).alias("held_out"), "text", "lang"
    )
    model = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, targeting an entropy halfway between the corpus and uniform entropies."""
    samples = sample_mixture(
        count_document_tokens(
            read_documents(spark, data_dir), load_training_encoder(spark)
        )
    )
    return samples.select("key.doc_id", *samples.drop("key").columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing the corpus for training."""
    return build_packing_plan(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a recurrent model, holding out a seventh of them from training."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(2, 7))


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token records, then read back each document's location and checksum."""
    records_dir = scratch_path(spark, "records")
    encoder = Encoder.from_file(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    write_records(read_documents(spark, data_dir), encoder, records_dir)
    return (
        read_records(spark, records_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
