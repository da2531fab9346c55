"""SimHash fingerprints of word windows, and blocking keys for near-duplicate lookup.

A fingerprint bit is set when more than half of the window's word hashes have it set. All 64 bits
are counted in parallel by a full-adder tree built from bitwise operators, which Spark compiles
through codegen. A higher-order function over the words would be interpreted and far slower.
"""

from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A much larger adder tree would exceed the JVM's method size limit for JIT compilation.
MAX_WINDOW_WORDS = 63
MAX_RADIUS = 31

_SIZE_BITS = 6
# The low bits of a key encode the window size and the block index.
_TAG_BITS = _SIZE_BITS + 4


def with_fingerprint(windows: DataFrame, max_words: int) -> DataFrame:
    """Replace the ``hashes`` array column (at most ``max_words`` long) with its ``fingerprint``."""
    other_cols = [name for name in windows.columns if name != "hashes"]
    top_bit = max_words.bit_length() - 1
    # Pad missing words with alternating all-zero and all-one hashes to preserve the majority.
    votes = [
        f"coalesce(get(hashes, {i}), {-(i % 2)}L)" for i in range(2 * 2**top_bit - 1)
    ]
    # summands[k] holds 64-bit values whose bits have weight 2**k. The highest carry is the majority.
    summands = [votes, *([] for _ in range(top_bit))]
    while not summands[top_bit]:
        summands = _carry_save_add(_carry_save_add(summands))
        names = [
            [f"sum_{k}_{i}" for i in range(len(terms))]
            for k, terms in enumerate(summands)
        ]
        aliased = (
            f"{sql} AS {name}"
            for pair in zip(summands, names)
            for sql, name in zip(*pair)
        )
        windows, summands = windows.selectExpr(*other_cols, *aliased), names
    return windows.selectExpr(*other_cols, f"{summands[top_bit][0]} AS fingerprint")


def block_keys(fingerprint: Column, window_size: Column, radius: int) -> Column:
    """Return the lookup keys for a window of ``window_size`` words, one per fingerprint block."""
    keys = [
        F.shiftleft(
            F.shiftrightunsigned(fingerprint, low).bitwiseAND(2**width - 1), _TAG_BITS
        )
        .bitwiseOR(block_index << _SIZE_BITS)
        .bitwiseOR(window_size)
        for block_index, (low, width) in enumerate(_block_bit_ranges(radius))
    ]
    return F.array(*keys)


def index_keys(fingerprint: Column, window_size: Column, radius: int) -> Column:
    """Return a window's index keys: each block and all of its single-bit flips.

    With more than ``radius / 2`` blocks, two fingerprints within the Hamming radius differ by at
    most one bit in some block, so they always match on a key (Norouzi, Punjani and Fleet, 2012).
    """
    flips = [
        [0, *(1 << _TAG_BITS + bit for bit in range(width))]
        for _, width in _block_bit_ranges(radius)
    ]
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in flips
    )
    return F.flatten(
        F.zip_with(
            block_keys(fingerprint, window_size, radius),
            F.expr(f"array({masks_sql})"),
            lambda key, masks: F.transform(masks, lambda mask: key.bitwiseXOR(mask)),
        )
    )


def index_key_count(radius: int) -> int:
    """Return the number of :func:`index_keys` per window."""
    return 64 + len(_block_bit_ranges(radius))


def _block_bit_ranges(radius: int) -> list[tuple[int, int]]:
    """Return the bit offset and width of each block."""
    n_blocks = max(2, radius // 2 + 1)
    return [
        (low, high - low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]


def _carry_save_add(summands: list[list[str]]) -> list[list[str]]:
    """Apply one layer of full adders, each reducing three summands to a sum and a carry."""
    result = [[] for _ in summands]
    for k, terms in enumerate(summands):
        for operands in batched(terms, 3):
            if len(operands) < 3:
                result[k].extend(operands)
            else:
                a, b, c = operands
                result[k].append(f"(({a} ^ {b}) ^ {c})")
                result[k + 1].append(f"(({a} & {b}) | (({a} ^ {b}) & {c}))")
    return result
