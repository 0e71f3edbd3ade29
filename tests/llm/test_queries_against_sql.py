"""Compare the deduplication queries, using production settings, against brute-force reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chairside.llm import queries, sql
from tests.llm.corpora import as_multiset


@pytest.fixture
def noisy_dir(sample_dir, tmp_path):
    """Write the sample embeddings plus synthetic noisy copies with cosine similarity above and below the threshold."""
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rng = np.random.default_rng(0)
    rows = table.to_pylist()
    for i, row in enumerate(rows[:40] * 6, 1):
        vector = np.array(row["embedding"])
        noise = rng.normal(0, rng.uniform(0.05, 0.25) * vector.std(), len(vector))
        rows.append(row | {"vec_id": -i, "embedding": (vector + noise).tolist()})
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "embeddings.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query, statement, tables, found",
    [
        pytest.param(
            queries.suffix_array_dedup,
            sql.REPEATED_BYTES,
            "small_dir",
            "n_removed",
            id="bytes",
        ),
        pytest.param(
            queries.substring_dedup,
            sql.REPEATED_PHRASES,
            "sample_dir",
            "n_removed",
            id="phrases",
        ),
        pytest.param(
            queries.ngram_jaccard_join,
            sql.NEAR_COPY_CLASSES,
            "sample_dir",
            "n_links",
            id="near copies",
        ),
        pytest.param(
            queries.embedding_near_dedup,
            sql.EMBEDDING_COMPONENTS,
            "noisy_dir",
            "n_links",
            id="embeddings",
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, tables, found):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        reference = connection.sql(statement)
        columns = reference.columns
        expected = reference.fetchall()
    result_df = query(spark, data_dir)
    rows = result_df.collect()
    assert result_df.columns == columns
    assert as_multiset(rows) == as_multiset(expected)
    assert 0 < sum(row[found] > 0 for row in rows) < len(rows)
