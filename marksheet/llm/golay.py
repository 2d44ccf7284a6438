"""Fuzzy hashing with the binary Golay code (23, 12), based on Berkovich and El-Qawasmeh (2000).

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords.
Decoding a word and its 23 single-bit variants yields either one or six distinct codewords. Two words within
Hamming distance 2 share a variant, and therefore a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_INDICES = 6
NO_INDEX = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CORRECTED_BITS = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def find_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within Hamming distance 4, one row per word, padded with ``NO_INDEX``."""
    xor_masks = _INDEX_FLIPS[_compute_syndromes(words)]
    return np.where(
        xor_masks == NO_INDEX, NO_INDEX, (words[:, None] >> _CHECK_BITS) ^ xor_masks
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. The result depends only on the word's error pattern."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_index_flips() -> np.ndarray:
    """Build a syndrome lookup table of XOR masks that map a word's upper 12 bits to nearby codeword indices."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [
            sum(masks)
            for weight in range(_CORRECTED_BITS + 1)
            for masks in combinations(bit_masks, weight)
        ]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    variant_masks = np.array([0, *bit_masks])
    codeword_masks = (
        variant_masks
        ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ variant_masks)]
    )
    index_masks = [sorted(set(row)) for row in (codeword_masks >> _CHECK_BITS).tolist()]
    return np.array(
        [row + [NO_INDEX] * (MAX_INDICES - len(row)) for row in index_masks], np.int16
    )


_INDEX_FLIPS = _build_index_flips()
