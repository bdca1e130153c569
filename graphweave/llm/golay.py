"""Nearest codewords of the extended binary Golay code, as short keys for bit strings.

The code has 4096 words of 24 bits, any two at least 8 bits apart, and every
24-bit string lies within 4 bits of at least one.  A string's keys are the
indices of its nearest codewords: one index if the nearest is within 3 bits,
six if it is 4 bits away.  Two strings that differ in one bit always share a
key, and so do two strings of even weight that differ in two bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which spans the 23-bit code
KEYS = 6


def parity(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.uint32) & 1


def check_bits(data: np.ndarray) -> np.ndarray:
    """The 12 check bits of 12 data bits: the remainder by the generator, and a parity bit."""
    rest = data.astype(np.uint32) << 11
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest << 1 | parity(data.astype(np.uint32) << 11 | rest)


def error_table() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the data bits of the nearest error patterns, and how many there are."""
    checks = check_bits(np.arange(4096))
    errors = np.zeros((4096, KEYS), np.uint16)
    count = np.zeros(4096, np.uint8)
    weight = np.full(4096, 9)
    for n in range(5):
        for bits in combinations(range(24), n):
            error = sum(1 << b for b in bits)
            syndrome = int(checks[error >> 12]) ^ (error & 0xFFF)
            if weight[syndrome] >= n:
                weight[syndrome] = n
                errors[syndrome, count[syndrome]] = error >> 12
                count[syndrome] += 1
    return errors, count


def nearest(strings: np.ndarray,
            table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each 24-bit string, up to six codeword indices, and which of them are used.

    ``table`` is the result of ``error_table``.
    """
    strings = strings.astype(np.uint32)
    errors, count = table
    syndrome = check_bits(strings >> 12) ^ (strings & 0xFFF)
    keys = (strings >> 12)[:, None] ^ errors[syndrome]
    return keys.astype(np.uint64), np.arange(KEYS) < count[syndrome][:, None]


def with_parity(strings: np.ndarray) -> np.ndarray:
    """Strings of up to 23 bits with a last bit that makes their weight even."""
    strings = strings.astype(np.uint32)
    return strings << 1 | parity(strings)
