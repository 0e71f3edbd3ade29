"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.frames import checkpoint_to_scratch, sanitize_utf8
from chairside.operators.aggregates import union_all


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_labels(labels: DataFrame, limit: int, per_label: bool = False) -> DataFrame:
    """Sample at most `limit` (`doc_id`, `label`) rows by id hash, either in total or `per_label`.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped. Duplicate rows count once.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter(F.col("label") == F.col("highest")).drop(
        "highest"
    )
    strata = (
        [consistent_labels.filter(F.col("label") == label) for label in (0, 1)]
        if per_label
        else [consistent_labels]
    )
    return union_all(
        stratum.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        for stratum in strata
    )


def join_labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join one `text` to each row of a bounded label `sample`. Blank documents carry no signal and are dropped."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("text").rlike(r"\S")
    )
    texts = texts.join(F.broadcast(sample), "doc_id")
    return checkpoint_to_scratch(
        texts.groupBy("doc_id", "label").agg(sanitize_utf8(F.min("text")).alias("text"))
    )
