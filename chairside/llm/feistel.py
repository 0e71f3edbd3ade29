"""A keyed permutation of mixed-radix numbers, written as Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.llm.frames import let

FEISTEL_STEPS = 10


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of digits, keeping digit `i` below `radices[i]`.

    This is an alternating Feistel network: rounds alternate between the even- and odd-indexed digits, adding to each
    a SHA-256 of the key and the other half, modulo its radix. Every round is invertible, so the result is a
    permutation; without the key it cannot be computed in either direction.
    """

    def apply_round(state: Column, step: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != step % 2)
        seed = F.sha2(
            F.concat_ws(
                ":", key, step.cast("string"), fixed_half.cast("array<string>")
            ),
            256,
        )

        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            shift = F.conv(
                F.sha2(F.concat(seed, index.cast("string")), 256).substr(1, 15), 16, 10
            ).cast("long")
            return F.when(
                index % 2 == step % 2, (digit + shift) % radices[index]
            ).otherwise(digit)

        return let(
            seed,
            lambda round_seed: F.transform(
                state, lambda digit, index: shift_digit(digit, index, round_seed)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(FEISTEL_STEPS - 1)),
        digits.cast("array<long>"),
        apply_round,
    )
