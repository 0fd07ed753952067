"""Fuzzy hashing with the binary Golay code: 64-bit values within Hamming distance 3 always share a key.

The (23, 12) code is perfect, so every 23-bit word decodes to exactly one of 4,096 codewords. Decoding a word and its
23 one-bit neighbors gives one or six codewords. Two words within Hamming distance 2 always have one in common: the
codeword of a word within one bit of both.

Treat a value as a ring of four 16-bit blocks with three bit errors in total. By the pigeonhole principle, some block
is error-free and its next two blocks contain at most two errors. Each key therefore combines a block's exact bits
with a nearby codeword of the 23 bits that follow it. This gives about 21 keys per value, and unrelated values collide
once in two million pairs, 150 times less often than when keyed on the blocks alone.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_BLOCKS, _BLOCK_BITS = 4, 16
_MAX_NEARBY_CODEWORDS = 6


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which depends only on its error pattern."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its nearby codeword indices."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bit_masks, weight)
        ]
    )
    error_by_syndrome = errors[np.argsort(_syndrome(errors))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips
        ^ error_by_syndrome[np.arange(1 << _CHECK_BITS)[:, None] ^ _syndrome(flips)]
    ) >> _CHECK_BITS
    return np.array(
        [np.resize(np.unique(row), _MAX_NEARBY_CODEWORDS) for row in corrections],
        np.int16,
    )


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word. All six are equal if the word is within two bits of a codeword."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_syndrome(words)]


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each 64-bit value, along with each key's source index in ``values``."""
    rotated, keys = values.astype(np.uint64), []
    for block in range(_BLOCKS):
        block_key = (rotated % (1 << _BLOCK_BITS)).astype(
            np.int64
        ) | block << _BLOCK_BITS
        segment = ((rotated >> _BLOCK_BITS) % (1 << _WORD_BITS)).astype(np.int64)
        keys.append(block_key[:, None] << _INDEX_BITS | nearby_codewords(segment))
        rotated = rotated >> _BLOCK_BITS | rotated << (64 - _BLOCK_BITS)
    keys = np.hstack(keys)
    is_distinct = np.diff(keys, prepend=-1) != 0
    return keys[is_distinct].astype(np.int32), np.nonzero(is_distinct)[0]
