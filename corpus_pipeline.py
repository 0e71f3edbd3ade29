"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in `spark.checkpoint.dir`
and read back, so losing an executor recomputes at most part of one stage. All stages but the last preserve the
input columns. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import queries
from chairside.llm.frames import checkpoint_to_scratch
from chairside.llm.jaccard_join import drop_near_duplicates
from chairside.llm.mixing import mix_documents
from chairside.llm.pii import pseudonymize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and blank texts using a classifier fitted on the labeled corpus in `sf_dir`."""
    return docs.filter(
        queries.quality_classifier(spark, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows, text lengths and nulls."""
    return pseudonymize(docs, queries.pseudonym_key(spark), kinds_column=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its target share. Drop those with no words."""
    return mix_documents(docs, queries.TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` for each row. Null or blank text yields no tokens."""
    encoded_df = docs.select(
        "doc_id", "source", queries.word_tokenizer().encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = queries.read_input(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs
