"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for querying an id sequence without decoding it.

Plane 0 holds the most significant bit of every id. The ids are then stably sorted by that bit, plane 1 holds their
next bit in the new order, and so on. Accessing, counting or locating an id takes one rank or select per plane.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# One 32-bit count per 512-bit block keeps the rank directory at 1/16 of the plane's size.
BLOCK_BITS = 512
_BLOCK_WORDS = BLOCK_BITS // 64


class BitPlane:
    """Bit vector supporting rank and select. ``packed`` is zero-padded to a block boundary by at least one bit."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.bitwise_count(self._blocks).sum(axis=1).cumsum()]
        ).astype(np.uint32)

    @property
    def zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        rank_in_block = np.bitwise_count(
            self._blocks[block_idx] << (64 - prefix_bits)
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[block_idx] + rank_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int16)
        offset = (ranks - block_ranks[block_idx])[:, None]
        is_preceding = popcounts.cumsum(axis=1, dtype=np.int16) <= offset
        word_idx = is_preceding.sum(axis=1, keepdims=True)
        offset = offset - (popcounts * is_preceding).sum(axis=1, keepdims=True)
        bits = np.unpackbits(
            np.take_along_axis(words, word_idx, axis=1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            block_idx * BLOCK_BITS
            + word_idx[:, 0] * 64
            + (bits.cumsum(axis=1, dtype=np.uint8) <= offset).sum(axis=1)
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of ids with the given bits to their positions in the next plane."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """Sequence of fewer than 2**32 unsigned ids, stored as one plane per bit of the largest id."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from an array of ids."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by undoing the sorts from the last plane to the first."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            sorted_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = sorted_ids[: plane.zeros]
            ids[np.flatnonzero(bits)] = sorted_ids[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def _final_range(self, token: int, stop: int) -> tuple[int, int]:
        if not 0 <= token < 1 << len(self.planes):
            return 0, 0
        bounds = np.array([0, stop])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(token >> shift & 1, bounds)
        return int(bounds[0]), int(bounds[1])

    def rank(self, token: int, stop: int) -> int:
        """Count the occurrences of ``token`` before position ``stop``."""
        start, end = self._final_range(token, stop)
        return end - start

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``token`` at each zero-based rank."""
        positions = self._final_range(token, 0)[0] + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
