"""Prefix filtering with token combinations: sets with high Jaccard similarity share a signature.

Tokens are sorted by ascending frequency. A rare token is a signature on its own. Frequent tokens
would produce too many candidates, so they are combined into pairs, and the most frequent into
triples (Wang et al., 2016). Combinations are formed within small hash groups, which keeps their
number proportional to the prefix length.

A set that shares none of a group's ``k``-combinations contains at most ``k - 1`` of its tokens. The
prefix is extended until any set with no common signature would be missing too many tokens to match.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

_MAX_COMBINATION_SIZE = 3
_SIGNATURE_MASK = (1 << 63) - 1


def combination_sizes(log_frequencies: np.ndarray, rare_count: int) -> np.ndarray:
    """Return 1 for tokens in up to ``rare_count`` sets, 2 for up to its square, and 3 otherwise."""
    log_rare_count = math.log2(rare_count)
    return (
        1
        + (log_frequencies > log_rare_count).astype(int)
        + (log_frequencies > 2 * log_rare_count)
    )


def max_missing_tokens(set_size: int, threshold: Fraction) -> int:
    """Return how many of a set's tokens another set can be missing and still meet ``threshold``."""
    return (
        set_size
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )


def generate_signatures(
    tokens: Sequence[int],
    combo_sizes: Sequence[int],
    n_unique: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield the signatures of a set of ordered ``tokens`` plus ``n_unique`` tokens unique to it.

    ``combo_sizes`` gives each token's combination size. Each signature is paired with the number of
    tokens a candidate must be missing if it shares no earlier signature. Two sets are matched using
    the hash grouping for the smaller set's power-of-two size class.
    """
    set_size = n_unique + len(tokens)
    max_missing = max_missing_tokens(set_size, threshold)
    for size_class in range(
        (set_size - max_missing).bit_length(), set_size.bit_length() + 1
    ):
        n_groups = _group_count(1 << (size_class - 1), threshold)
        groups = defaultdict(list)
        n_missing = n_unique
        for token, k in zip(tokens, combo_sizes):
            if n_missing > max_missing:
                break
            if k == 1 or not n_groups:
                partial_combos = [()]
            else:
                group = groups[k, token % n_groups]
                partial_combos = list(combinations(group, k - 1))
                group.append(token)
            for other_tokens in partial_combos:
                yield sum(other_tokens, token + size_class) & _SIGNATURE_MASK, n_missing
            n_missing += bool(partial_combos)


def _group_count(min_set_size: int, threshold: Fraction) -> int:
    """Return about one group per prefix token, capped so the extended prefix fits in the set."""
    max_missing = max_missing_tokens(min_set_size, threshold)
    extension_per_group = sum(range(_MAX_COMBINATION_SIZE))
    return min(max_missing + 1, (min_set_size - max_missing - 1) // extension_per_group)
