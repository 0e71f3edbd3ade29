"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

import hashlib
import os
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.arrays import list_offsets
from chairside.llm.bpe import BpeTokenizer
from chairside.llm.embedding_dedup import link_embeddings
from chairside.llm.examples import in_fold
from chairside.llm.frames import apply_arrow_udf
from chairside.llm.jaccard_join import jaccard_join
from chairside.llm.mixing import MixConfig, plan_mix, word_count
from chairside.llm.phrase_dedup import remove_repeated_phrases
from chairside.llm.pii import pseudonymize
from chairside.llm.quality import QualityClassifier, fit_quality_classifier
from chairside.llm.suffix_dedup import remove_repeated_bytes
from chairside.llm.toxicity import fit_toxicity_classifier

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# The folds whose labels are held out from training, as (fold, number of folds).
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)

TRAINING_MIX = MixConfig(weights=(3, 1, 2), share=1.5, max_repeats=2)

VOCABULARY_FILE = "word_bpe_49k.json"

# Session config for the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_SECRET = "spark.chairside.pseudonymSecret"
_DEMO_KEY = "not a secret"


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the corpus in `data_dir`, excluding the held-out labels."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return fit_quality_classifier(read_input(spark, data_dir), labels)


def word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If it is unset, warn and fall back to a public demo key."""
    if key := spark.conf.get(PSEUDONYM_SECRET, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_SECRET} is not set, so anyone can reverse these pseudonyms",
        stacklevel=2,
    )
    return _DEMO_KEY


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_input(spark, data_dir).select("doc_id", "text"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII values replaced."""
    pseudonymized = pseudonymize(
        read_input(spark, data_dir).select("doc_id", "text"), pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, and whether its label was held out."""
    score = quality_classifier(spark, data_dir).score("text")
    return _predict_labels(
        read_input(spark, data_dir), score, QUALITY_THRESHOLD, QUALITY_HOLDOUT
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    tokenizer = word_tokenizer(tokenizer_dir)
    encoded = read_input(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        apply_arrow_udf(_digest_ids, "string", "ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    word_counts = read_input(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return plan_mix(word_counts, TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_input(spark, data_dir), n=5, threshold=0.8)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's maximum sentence toxicity score, and whether its label was held out."""
    documents = read_input(spark, data_dir)
    classifier = fit_toxicity_classifier(
        documents, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return _predict_labels(
        documents, classifier.score("text"), TOXICITY_THRESHOLD, TOXICITY_HOLDOUT
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag, at a cosine threshold of 0.98 within its label."""
    return link_embeddings(
        read_input(spark, data_dir, "embeddings"), threshold=0.98, within=["label"]
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word phrases seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_phrases(
        read_input(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    return (
        read_input(spark, data_dir, "labels")
        .filter(~in_fold(*holdout))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict_labels(
    documents: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored = documents.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _digest_ids(id_lists: pa.ListArray) -> pa.Array:
    """Return the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    id_arrays = np.split(
        id_lists.flatten().to_numpy().astype("<u4"), list_offsets(id_lists)[1:-1]
    )
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string())
