"""Bit packing for fixed-width unsigned integers, starting at the least significant bit of the first byte.

A block of 64 values of ``bit_width`` bits fills exactly ``bit_width`` 64-bit words. The n-th value of every block
therefore has the same word index and shift, so 64 vectorized operations handle any number of values.
"""

import numpy as np

_LANES = 64
_WORD = np.dtype("<u8")


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values into as few whole bytes as possible. Raises ``ValueError`` if a value overflows ``bit_width``."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} does not fit into {bit_width} bits.")
    blocks = (
        np.pad(values, (0, -len(values) % _LANES)).astype(_WORD).reshape(-1, _LANES)
    )
    words = np.zeros((len(blocks), bit_width), _WORD)
    for lane in range(_LANES):
        word_index, shift = divmod(lane * bit_width, 64)
        words[:, word_index] |= blocks[:, lane] << shift
        if shift + bit_width > 64:
            words[:, word_index + 1] |= blocks[:, lane] >> (64 - shift)
    return words.tobytes()[: (len(values) * bit_width + 7) // 8]


def unpack(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as little-endian 32-bit integers."""
    words = np.frombuffer(data + bytes(-len(data) % (8 * bit_width)), _WORD).reshape(
        -1, bit_width
    )
    blocks = np.empty((len(words), _LANES), "<u4")
    for lane in range(_LANES):
        word_index, shift = divmod(lane * bit_width, 64)
        values = words[:, word_index] >> shift
        if shift + bit_width > 64:
            values |= words[:, word_index + 1] << (64 - shift)
        blocks[:, lane] = values & ((1 << bit_width) - 1)
    return blocks.reshape(-1)[:count]
