import pytest

import corpus_pipeline
from chairside.llm import queries
from chairside.llm.frames import checkpoint_to_scratch
from tests.llm.corpora import replace_words, with_conflicting_columns
from tests.support import create_df

# Synthetic card number for testing.
CARD = "4111111111111111"


def run_stages(spark, docs, data_dir):
    """Run the pipeline and return each stage's checkpointed output, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = checkpoint_to_scratch(stage(spark, docs, data_dir))
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    corpus_df, labels_df = (
        queries.read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    good_doc = (
        corpus_df.join(labels_df.filter("quality = 1"), "doc_id")
        .filter("n_chars > 4000")
        .orderBy("doc_id")
        .first()
    )
    reversed_text = " ".join(reversed(good_doc.text.split()))
    injected_texts = {
        -5: good_doc.text,
        -4: replace_words(good_doc.text, 1, 2),
        -3: f"{reversed_text} {CARD}",
        -2: good_doc.text.replace(" ", " | "),
        -1: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] * 2 + [{"text": ""}]
    docs = with_conflicting_columns(
        corpus_df.unionByName(create_df(spark, corpus_df.schema, rows)),
        "score",
        "size",
        "n_tokens",
    )
    results = run_stages(spark, docs, sample_dir)
    assert all(result.columns == docs.columns for result in list(results.values())[:-1])

    filtered, deduplicated, pseudonymized, mixed, tokenized = (
        result.collect() for result in results.values()
    )
    assert sorted(row.doc_id for row in filtered if row.doc_id < 0) == [
        -5,
        -5,
        -4,
        -4,
        -3,
        -3,
    ]
    assert sorted(
        row.doc_id
        for row in deduplicated
        if row.doc_id in (*injected_texts, good_doc.doc_id)
    ) == [-5, -3]
    assert {row.doc_id: len(row.text) for row in pseudonymized} == {
        row.doc_id: len(row.text) for row in deduplicated
    }
    assert not any(CARD in row.text for row in pseudonymized)
    assert set(mixed) <= set(pseudonymized)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (pseudonymized, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized)


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_input(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "source", "token_ids", "n_tokens"],
        [],
    )
