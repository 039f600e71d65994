"""A keyed permutation of mixed-radix numbers, implemented with only built-in Spark SQL functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from inventmap.functions.arrays import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of ``digits``, each below its entry in ``radices``, one-to-one to another such array.

    This is an alternating Feistel network whose halves are the even and the odd positions. Each round adds a
    SHA-256 hash of the key and one half to every digit of the other half. The hashed half is unchanged, so
    ``inverse`` can undo the round by subtracting the same value.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws("|", seed, position), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                digit - shift if inverse else digit + shift, get(radices, position)
            )
            return when(is_active(position), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, position: ~is_active(position)).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws("|", key, size(state), round_index, fixed_half), 256),
            lambda seed: transform(
                state, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )

    round_indices = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )
    return aggregate(round_indices, digits.cast("array<bigint>"), apply_round)
