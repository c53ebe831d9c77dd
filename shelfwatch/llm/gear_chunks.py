"""Content-defined chunking with a gear hash and normalised chunk sizes (based on Xia et al., "FastCDC", 2016).

For each byte, the rolling hash shifts left and adds a random value from the gear table, so it depends only on the last
few bytes. A chunk ends where the top bits of the hash are zero. Boundaries depend on local content rather than offsets,
so they resynchronise soon after an insertion or deletion. *Normalisation* requires more zero bits while a chunk is
short and fewer once it is long, which narrows the chunk size distribution.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfwatch.llm.words import mix64

# The hash width in bits, which is also the size of its rolling window in bytes.
HASH_BITS = 16
MAX_CHUNK_BYTES = (1 << 16) - 1
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in bytes. Only a text's last chunk may be shorter than ``least``."""

    least: int = 16
    normal: int = 32
    most: int = 256
    normalisation: int = 1
    """The number of bits added to the boundary mask up to the ``normal`` size, and removed from it beyond that."""

    def __post_init__(self):
        if not HASH_BITS <= self.least <= self.normal <= self.most <= MAX_CHUNK_BYTES:
            raise ValueError(
                f"The sizes must rise, and lie from {HASH_BITS} to {MAX_CHUNK_BYTES}."
            )
        if not 0 < self.zero_bits[1] <= self.zero_bits[0] <= HASH_BITS:
            raise ValueError(
                "The hash has too few bits for this normal size and normalisation."
            )

    @property
    def zero_bits(self) -> tuple[int, int]:
        """The number of leading zero bits required to end a short chunk and a long chunk, respectively."""
        bits = self.normal.bit_length() - 1
        return bits + self.normalisation, bits - self.normalisation

    def bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return each chunk's start offset in ``data``, then the final end offset. Empty texts have no chunks."""
        hashes = gear_hashes(data)
        find_strict, find_loose = (
            (hashes < 1 << (HASH_BITS - bits)).tobytes().find for bits in self.zero_bits
        )
        # The boundary search starts at least one hash window into a chunk, so no text depends on the previous one.
        min_offset = self.least - 1
        normal_size = self.normal
        max_size = self.most
        bounds = [0]
        for start, end in pairwise(text_bounds.tolist()):
            while start < end:
                start = (
                    find_strict(1, start + min_offset, start + normal_size) + 1
                    or find_loose(1, start + normal_size, start + max_size) + 1
                    or start + max_size
                )
                bounds.append(start)
            bounds[-1] = end
        return np.array(bounds)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at every byte offset. Each vectorised pass doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
