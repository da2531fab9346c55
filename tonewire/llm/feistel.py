"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let

_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of ``digits``, each less than its entry in ``radices``.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds
    a SHA-256 hash of the key and one half to every digit of the other half, modulo its radix, so
    the result is always in range. With ``inverse``, the hashes are subtracted in reverse order.
    """
    rounds = list(range(_ROUNDS))[:: -1 if inverse else 1]

    def apply_round(state: Column, round_index: Column, radix: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, position: (position + round_index) % 2 == 1
        )
        seed = F.concat_ws(
            ",", key, round_index, F.size(state), fixed_half.cast("array<string>")
        )

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            digest = F.sha2(F.concat_ws(";", seed, position), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, radix[position]
            )
            return F.when(
                (position + round_index) % 2 == 0, shifted.cast("int")
            ).otherwise(digit)

        return let(
            seed,
            lambda s: F.transform(state, lambda digit, i: shift_digit(s, digit, i)),
        )

    return let(
        radices,
        lambda radix: F.aggregate(
            F.lit(rounds),
            digits.cast("array<int>"),
            lambda state, round_index: apply_round(state, round_index, radix),
        ),
    )
