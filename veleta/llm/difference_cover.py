"""DC3 (difference cover modulo 3) suffix sorting (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of every suffix, sorted by its first ``depth`` symbols.

    Symbols must be between 1 and 2**31. The suffixes at positions 1 and 2 modulo 3 form the sample.
    Their leading triples are ranked, and the string of ranks is sorted recursively to a third of
    the depth. Every other suffix is one symbol followed by a sample suffix, which is enough to sort
    it and merge it in.
    """
    n = len(symbols)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    if depth <= 1 or n <= 1:
        return _sort_with_indices(text[:n])[1]

    # If sampled, position n is an empty suffix that acts as a sentinel between the two halves.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    ranks, order = _rank_triples(text, sample)
    if ranks.max() < len(sample):
        order = build_suffix_array(ranks, -(-depth // 3))
    sample = sample[order]
    return _merge_suffixes(text, n, sample[sample < n])


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting packed values is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based dense rank of each key and the indices that sort the keys."""
    sorted_keys, order = _sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(sorted_keys, prepend=-1) != 0)
    return ranks, order


def _rank_triples(
    text: np.ndarray, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    base = int(text.max()) + 1
    pairs = text[sample] * base + text[sample + 1]
    if base**3 * len(sample) >= 2**61:
        pairs = _dense_rank(pairs)[0]
    return _dense_rank(pairs * base + text[sample + 2])


def _merge_suffixes(text: np.ndarray, n: int, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted ``sample``."""
    rank = np.zeros(n + 1, np.int64)

    def sort_keys(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (n + 1) + rank[starts + 1]

    def count_smaller(suffixes: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.sort(sort_keys(suffixes)), query_keys)

    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    rank[sample] = np.arange(1, len(sample) + 1)
    mod0_keys, order = _sort_with_indices(sort_keys(np.arange(0, n, 3)))
    mod0 = 3 * order
    n_smaller_mod1 = count_smaller(mod1, mod0_keys)
    rank[_insert_at(mod1, mod0, n_smaller_mod1)] = np.arange(
        1, len(mod1) + len(mod0) + 1
    )
    # Suffixes that are equal up to the full depth may compare either way; any order is valid.
    insert_indices = np.maximum.accumulate(
        n_smaller_mod1 + count_smaller(mod2, sort_keys(mod0))
    )
    return _insert_at(sample, mod0, insert_indices)


def _insert_at(base: np.ndarray, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``base`` with ``values`` inserted before ``indices``, which must be ascending."""
    merged = np.full(len(base) + len(values), -1)
    merged[indices + np.arange(len(values))] = values
    merged[merged < 0] = base
    return merged
