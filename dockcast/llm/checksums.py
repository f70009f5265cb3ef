"""CRC-32C of many byte strings at once, and its masked form in record files."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

POLYNOMIAL = 0x82F63B78  # CRC-32C (Castagnoli), bits reversed
MASK = 0xA282EAD8  # added to the rotated checksum in record files
BLOCK = 64  # 32-bit words that one lane takes


def halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A linear map on 32 bits as two tables for its lower and upper half, from its images of single bits."""
    tables = []
    for bits in (values[:16], values[16:]):
        table = np.zeros(1, np.uint32)
        for value in bits:
            table = np.r_[table, table ^ value]
        tables.append(table)
    return tables[0], tables[1]


def apply(tables: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    return tables[0][x & 0xFFFF] ^ tables[1][x >> 16]


@functools.cache
def maps() -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], int]:
    """What one word does to the register, what a block of zeros does, and the word that fills it with ones."""
    state = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
    for _ in range(32):
        state = (state >> 1) ^ np.where(state & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    word = halves(state)
    state = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
    for _ in range(BLOCK):
        state = apply(word, state)
    ones = 0xFFFFFFFF
    for _ in range(32):
        ones = ((ones ^ POLYNOMIAL) << 1 | 1) if ones >> 31 else ones << 1
    return word, halves(state), ones


def crc32c(data: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of each byte string.

    Zeros before a message don't change an empty register, so every message is padded in
    front to whole blocks; all blocks run side by side and are then chained per message.
    """
    if not len(data):
        return np.zeros(0, np.uint32)
    word, zeros, ones = maps()
    width = 4 * BLOCK
    sizes = np.array([len(x) + 4 for x in data])
    blocks = -(-sizes // width)
    ends = np.cumsum(blocks)
    room = np.zeros(ends[-1] * width, np.uint8)
    first = np.frombuffer(np.uint32(ones).tobytes(), np.uint8)
    for x, end, size in zip(data, (ends * width).tolist(), sizes.tolist()):
        room[end - size : end - size + 4] = first
        room[end - size + 4 : end] = np.frombuffer(x, np.uint8)
    lanes = np.ascontiguousarray(room.view("<u4").reshape(-1, BLOCK).T)
    register = np.zeros(lanes.shape[1], np.uint32)
    for row in lanes:
        register = apply(word, register ^ row)
    order = np.argsort(-blocks, kind="stable")
    counts, starts = blocks[order], (ends - blocks)[order]
    out = register[starts]
    for k in range(1, counts[0]):
        n = np.searchsorted(-counts, -k)  # messages with more than k blocks
        out[:n] = apply(zeros, out[:n]) ^ register[starts[:n] + k]
    back = np.empty_like(out)
    back[order] = out
    return ~back


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums as record files store them, so that one over data holding checksums stays sound."""
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(MASK)
