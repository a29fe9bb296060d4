"""Exact tokenization that does the expensive work once per distinct chunk of text.

Texts are split into chunks, roughly words, at boundaries where the tokenizer also splits. A text's
tokens are then the concatenated tokens of its chunks, most of which are already cached.
"""

import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotemill.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    iter_text_slices,
    utf8_bytes,
)

_CACHED_CHUNKS = 250_000
_SLICE_BYTES = 2**20
_CACHED_LENGTH = 32

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = re.compile(f" [{_LETTERS}]+")
_OTHER, _BLANK, _LETTER, _MARK = range(4)
# Synthetic text covering the boundary cases that tokenizers handle differently.
_PROBE_TEXT = "The  Élan's café,\tdon't.\n\nOK!! 1234 x_y a-b \u00a0 e\u0301. 中文 😀# (naïve) ÿ ß  "


class Chunks(NamedTuple):
    """Dictionary-encoded chunks; text `i` is `codes[offsets[i]:offsets[i + 1]]`, indexing `distinct`."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def expand(
        self, values: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each chunk with its slice of `values`; return the result and new text offsets."""
        chunk_lengths = lengths[self.codes]
        indices = expand_ranges(lengths_to_offsets(lengths)[self.codes], chunk_lengths)
        return values[indices], lengths_to_offsets(chunk_lengths)[self.offsets]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class ChunkTokenizer:
    """Applies a `tokenizers` JSON file without added special tokens, truncation or padding.

    The file is read on construction and serialized with this object. Raises `ValueError` for a
    tokenizer whose tokens span word boundaries or depend on where a text begins.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        probe = f"{_PROBE_TEXT}{_PROBE_TEXT.join(self._special_ids)} end"
        ids, _ = self.encode(pa.array([probe], pa.large_string()))
        if ids.tolist() != self._library.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"The tokenizer in {path} does not work word by word")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for slice_ids, offsets in map(
            self._encode_slice, iter_text_slices(texts, _SLICE_BYTES)
        ):
            ids.append(slice_ids)
            lengths += np.diff(offsets).tolist()
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def chunks(self, texts: pa.LargeStringArray) -> Chunks:
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._safe_cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            texts.type, len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Chunks(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def pre_tokens(self, chunk: str) -> list[str]:
        """Normalize and pre-tokenize `chunk`, leaving special tokens unchanged."""
        if _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return [chunk.translate(self._plain_spelling)]
        result = []
        for part in self._around_specials.split(chunk):
            result += (
                [part] if part in self._special_ids else self._library_pre_tokens(part)
            )
        return result

    def n_pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self._special_ids else len(self._pieces(pre_token))

    def _encode_slice(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = self.chunks(texts)
        get_cached = self._cache.get
        packed = [
            get_cached(chunk) or self._packed_ids(chunk) for chunk in chunks.distinct
        ]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return chunks.expand(np.frombuffer(b"".join(packed), np.uint32), lengths)

    def _packed_ids(self, chunk: str) -> bytes:
        ids = []
        for pre_token in self.pre_tokens(chunk):
            if pre_token in self._special_ids:
                ids.append(self._special_ids[pre_token])
            else:
                ids += [piece.id for piece in self._pieces(pre_token)]
        packed = array("I", ids).tobytes()
        if len(self._cache) < _CACHED_CHUNKS and len(chunk) <= _CACHED_LENGTH:
            self._cache[chunk] = packed
        return packed

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find split offsets: ASCII whitespace after non-whitespace, or punctuation after a Latin letter."""
        padded = b"   " + data.tobytes()
        kinds = np.frombuffer(padded.translate(self._byte_kinds), np.uint8)
        positions = np.flatnonzero((kinds[3:] == _BLANK) | (kinds[3:] == _MARK))
        prev3, prev2, prev1 = (
            np.frombuffer(padded, np.uint8)[shift:][positions] for shift in range(3)
        )
        prev_kind = kinds[2:][positions]
        # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3; U+00C0 to U+00FF start with C3.
        may_follow_space = (
            (prev_kind == _BLANK) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
        )
        after_accented = (
            (prev2 == 0xC3) & (prev1 != "×".encode()[1]) & (prev1 != "÷".encode()[1])
        )
        after_letter = (prev_kind == _LETTER) | after_accented
        return positions[
            np.where(kinds[3:][positions] == _BLANK, ~may_follow_space, after_letter)
        ]

    def _library_pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._library.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        if tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _pieces(self):
        return self._library.model.tokenize

    @cached_property
    def _cache(self) -> dict[str, bytes]:
        """Packed token ids by chunk. No eviction, since nearly all frequent chunks appear early."""
        return {}

    @cached_property
    def _special_ids(self) -> dict[str, int]:
        added_tokens = self._library.get_added_tokens_decoder()
        return {token.content: token_id for token_id, token in added_tokens.items()}

    @cached_property
    def _around_specials(self) -> re.Pattern:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Byte classification table. `_MARK` excludes `'`, `_` and characters in special tokens."""
        punctuation = set(string.punctuation) - set("'_").union(*self._special_ids)
        kinds = dict.fromkeys(string.whitespace, _BLANK) | dict.fromkeys(
            punctuation, _MARK
        )
        kinds |= dict.fromkeys(string.ascii_letters, _LETTER)
        return bytes(kinds.get(chr(byte), _OTHER) for byte in range(256))

    @cached_property
    def _plain_spelling(self) -> list[str]:
        """Translation table for pre-tokenizing a space followed by a run of Latin letters."""
        table = ["".join(self._library_pre_tokens(chr(code))) for code in range(256)]
        table[ord(" ")] = "".join(self._library_pre_tokens(" a"))[:-1]
        return table
