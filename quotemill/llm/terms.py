"""Convert texts to sequences of hashed terms, for models and indexes that don't need the strings.

A term is a lowercased run of letters, digits and non-ASCII characters, or a run of ASCII
punctuation.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import offsets_to_segment_ids, utf8_bytes

SPACE, WORD, PUNCTUATION = range(3)
BYTE_KINDS = bytes(
    SPACE if byte <= 0x20 else PUNCTUATION if chr(byte) in string.punctuation else WORD
    for byte in range(256)
)
# SplitMix64 constants: the increment and the multipliers for its two mixing steps.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Terms(NamedTuple):
    """Ordered term hashes for a batch of texts; text `i` has `hashes[offsets[i]:offsets[i + 1]]`.

    `heads` holds each term's first eight bytes.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray

    def with_stems(self, *prefix_lengths: int) -> "Terms":
        """Insert prefix hashes after each term, as approximate stems shared by inflected forms."""
        stems = [
            mix64(self.heads & _LOW_BYTE_MASKS[length]) for length in prefix_lengths
        ]
        n_forms = 1 + len(prefix_lengths)
        hashes = np.column_stack([self.hashes, *stems]).ravel()
        return Terms(hashes, self.offsets * n_forms, self.heads.repeat(n_forms))

    def frequencies(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted term frequencies as (text index, leading `bits` of the hash, count)."""
        keys = offsets_to_segment_ids(self.offsets) << bits | leading_bits(
            self.hashes, bits
        )
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> bits, keys & (2**bits - 1), counts


def hash_terms(texts: pa.LargeStringArray) -> Terms:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    padded = data.tobytes() + bytes(8)
    kinds = np.frombuffer(padded.translate(BYTE_KINDS), np.uint8)[: len(data) + 1]
    is_boundary = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    term_indices = np.flatnonzero(kinds[boundaries[:-1]] != SPACE)
    starts = boundaries[term_indices]
    hashes, prefixes = _hash_byte_spans(
        padded, starts, boundaries[term_indices + 1] - starts
    )
    return Terms(hashes, np.searchsorted(starts, offsets), prefixes)


def leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects all others."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def _hash_byte_spans(
    padded: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash each span in eight-byte blocks; return the hashes and each span's first block."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefixes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    tail_starts = np.cumsum(n_tail_blocks) - n_tail_blocks
    span_ids = np.repeat(long_spans, n_tail_blocks)
    byte_offsets = 8 * (
        1 + np.arange(len(span_ids)) - np.repeat(tail_starts, n_tail_blocks)
    )
    tail_blocks = (
        blocks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64), tail_starts
    )
    return hashes, prefixes
