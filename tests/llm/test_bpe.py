import hashlib
import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chairside.llm import queries
from chairside.llm.bpe import BpeTokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

EDGE_CASE_TEXTS = [
    "It's WE'LL don't 'S x''s 1234 ½ ²",
    "ΟΔΟΣ İstanbul ǅ ß é Å a b c\u0085d\x1ce\0f",
    "日本語のテキスト 😀👍🏽 <|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w>",
    " ".join("a" * length for length in (1, 2, 3, 127, 128, 129, 130)),
    generate_text(1, 6000).replace(" ", ""),
    "!" * 5001,
    generate_text(2, 50_000),
]


@pytest.fixture(scope="module")
def ours():
    return queries.word_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_matches_reference_on_edge_cases(spark, ours, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS * 2]
    encoded_df = with_conflicting_columns(documents(spark, rows), "ids").withColumn(
        "ids", ours.encode("text")
    )
    actual = encoded_df.select("ids", ours.decode("ids")).collect()
    assert list(map(tuple, actual)) == [round_trip(library, text) for _, text in rows]
    assert documents(spark, []).select(ours.encode("text")).collect() == []


def test_encoding_matches_reference_on_latin_characters(ours, library):
    texts = [
        f"{char} a{char}b {char}{char}! 1{char}'{char}"
        for char in map(chr, range(0x400))
    ]
    assert ours.encode_batch(pa.array(texts)).to_pylist() == [
        round_trip(library, text)[0] for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("abt hesA'.é"), min_size=1, max_size=4))
def test_encoding_matches_reference_on_arbitrary_text(ours, library, texts):
    assert ours.encode_batch(pa.array(texts)).to_pylist() == [
        round_trip(library, text)[0] for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark, ours):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([320, None, -5, 10**6, 49407],)]
    )
    assert [row[0] for row in df.select(ours.decode("ids")).collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_query_returns_expected_digests(spark, small_dir, library):
    expected = set()
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids, decoded = round_trip(library, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(queries.bpe_round_trip(spark, small_dir).collect()) == expected
