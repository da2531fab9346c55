"""A term's feature bucket as an expression, for use inside a row's array of terms.

``HashingTF`` applies MurmurHash3 (x86, 32 bits, seed 42), but only to whole arrays. SQL's ``hash``
is the same function on words that fill whole blocks of four bytes. On another word, padded with
zeros, it differs only in that it stirs the state after the last block and mixes in the padded
length. Both steps can be undone, which is far cheaper than hashing byte by byte in SQL.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let

# The constants with which MurmurHash3 stirs its state after a block, and mixes it at the end.
_STIR_ROTATION = 13
_STIR_FACTOR = 5
_STIR_ADDEND = 0xE6546B64
_FIRST_FACTOR = 0x85EBCA6B
_SECOND_FACTOR = 0xC2B2AE35

_LOW_32_BITS = 0xFFFFFFFF


def term_bucket(term: Column, n_buckets: int) -> Column:
    """The bucket that ``HashingTF`` gives an ASCII ``term``."""
    length = F.octet_length(term)
    padded_length = (length + 3).bitwiseAND(-4)
    steps = [
        # Undo the final mix and the last stir.
        lambda h: _divide_mod32(_xor_shift_right(h, 16), _SECOND_FACTOR),
        lambda h: _divide_mod32(
            _xor_shift_right(h, 13).bitwiseXOR(F.shiftright(h, 26)), _FIRST_FACTOR
        ),
        lambda h: _divide_mod32(
            _xor_shift_right(h, 16).bitwiseXOR(padded_length) - _STIR_ADDEND,
            _STIR_FACTOR,
        ),
        lambda h: _rotate_right(h, _STIR_ROTATION).bitwiseXOR(length),
        # Mix again, with the true length.
        lambda h: _times(_xor_shift_right(h, 16), _FIRST_FACTOR),
        lambda h: _times(_xor_shift_right(h, 13), _SECOND_FACTOR),
        lambda h: F.shiftright(F.shiftleft(_xor_shift_right(h, 16), 32), 32),
    ]
    unsigned = F.hash(F.rpad(term, padded_length, "\0")).bitwiseAND(_LOW_32_BITS)
    signed = F.when(length == padded_length, F.hash(term)).otherwise(
        reduce(let, steps, unsigned)
    )
    return F.pmod(signed, F.lit(n_buckets)).cast("int")


def _times(value: Column, factor: int) -> Column:
    """The product modulo 2**32. The factor is taken as signed, which keeps it within 64 bits."""
    return (value * (factor - (factor >> 31 << 32))).bitwiseAND(_LOW_32_BITS)


def _divide_mod32(value: Column, factor: int) -> Column:
    return _times(value, pow(factor, -1, 2**32))


def _rotate_right(value: Column, bits: int) -> Column:
    wrapped = F.shiftleft(value, 32 - bits).bitwiseAND(_LOW_32_BITS)
    return F.shiftright(value, bits).bitwiseOR(wrapped)


def _xor_shift_right(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))
