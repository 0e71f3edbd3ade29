"""MinHash fingerprints: compact strings stored with documents to estimate their similarity later."""

import binascii
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName
from chairside.llm.arrays import to_list_array
from chairside.llm.frames import DOCUMENT_KEY, digest, let, apply_arrow_udf
from chairside.llm.jaccard_join import RECALL, link_by_bands
from chairside.llm.minhash import choose_banding, compute_signatures
from chairside.llm.units import hash_shingles

PERMUTATIONS = 128

_DIGITS = 8
_BYTES_PER_WORD = 6


def fingerprint(
    text: ColumnOrName, n: int = 5, permutations: int = PERMUTATIONS, seed: int = 0
) -> Column:
    """Compute the MinHash signature of all `n`-word shingles in a text, as eight hex digits per permutation.

    Texts with the same words have the same fingerprint, regardless of length. A text of fewer than `n` words is one
    shingle. Null, empty and blank texts all have the fingerprint `ff...f`.
    """
    return compute_fingerprints([text], n, permutations, seed)[0]


def compute_fingerprints(
    texts: Sequence[ColumnOrName],
    n: int = 5,
    permutations: int = PERMUTATIONS,
    seed: int = 0,
) -> Column:
    """Return an array with the `fingerprint` of each text column. Duplicate texts in a batch are hashed once."""

    def minhash(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        signatures = compute_signatures(
            *hash_shingles(encoded.dictionary, n), permutations, seed
        )
        hex_signatures = np.frombuffer(
            binascii.hexlify(signatures.astype(">u4").tobytes()),
            f"S{_DIGITS * permutations}",
        )
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        offsets = np.arange(0, len(row_major_indices) + 1, len(columns))
        return to_list_array(
            offsets,
            pa.array(hex_signatures.tolist(), pa.string()).take(row_major_indices),
        )

    return apply_arrow_udf(minhash, "array<string>", *texts)


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints; null if either is null."""
    width = F.lit(_DIGITS // 2)

    def match_fraction(pair: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(pair[0]), width)
        matches = F.transform(
            starts,
            lambda pos: (pair[0].substr(pos, width) == pair[1].substr(pos, width)).cast(
                "int"
            ),
        )
        return (
            F.aggregate(matches, F.lit(0), lambda acc, x: acc + x)
            * width
            / F.length(pair[0])
        )

    return let(F.array(F.unhex(left), F.unhex(right)), match_fraction)


def match_fingerprints(
    documents: DataFrame,
    n: int = 5,
    permutations: int = PERMUTATIONS,
    threshold: float = 0.8,
    recall: float = RECALL,
    keyed: bool = False,
) -> DataFrame:
    """Find near-duplicates among documents with a `fingerprint` precomputed using `n` and `permutations`.

    Candidates come from a join on fingerprint bands, so only their texts are shingled again to verify Jaccard
    similarity. The output and edge-case handling match `jaccard_join`. If `keyed`, the `DOCUMENT_KEY` columns are
    appended to distinguish rows with the same id.
    """
    banding = choose_banding(threshold, recall, permutations)
    width = _DIGITS * banding.rows
    digits = F.col("fingerprint").cast("binary")
    bands = [
        F.xxhash64(F.lit(band), digits.substr(band * width + 1, width))
        for band in range(banding.bands)
    ]
    sketch = F.struct(
        F.when(
            F.col("fingerprint") != "f" * _DIGITS * permutations, digest("text")
        ).alias("node"),
        F.ceil(F.octet_length("text") / _BYTES_PER_WORD).alias("size"),
        F.array(*bands).alias("bands"),
    )
    linked = link_by_bands(documents, sketch, n, threshold, compress=True)
    return linked.select(
        "doc_id", "class_id", "n_links", *(DOCUMENT_KEY if keyed else ())
    )
