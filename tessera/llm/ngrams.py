"""Presence of hashed character n-grams in whole texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SLICE = 1 << 20  # characters handled at a time; slices overlap, so no n-gram is lost


def ngram_presence(text: str, orders: Sequence[int], bits: int) -> np.ndarray:
    """A flag for each of 2**bits buckets: does the text hold an n-gram hashed there?"""
    present = np.zeros(1 << bits, bool)
    longest = max(orders)
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE + longest - 1]
                              .encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled = np.zeros(len(codes), np.uint32)
        for order in range(1, longest + 1):
            rolled = rolled[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:]
            if not len(rolled):
                break
            if order in orders:
                mixed = (rolled ^ np.uint32(order * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
                present[mixed >> np.uint32(32 - bits)] = True
    return present
