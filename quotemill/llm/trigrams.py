"""Boolean trigram queries derived from regular expressions, and an inverted index to run them on.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8
bytes with A to Z lowercased. A query matches every text its regex matches (no false negatives).
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re._parser import parse
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotemill.llm.batches import utf8_bytes

_MAX_EXACT_SET_SIZE = 16
_MAX_CHAR_CLASS_SIZE = 6


class TrigramQuery(NamedTuple):
    """An AND of `parts` if `needs_all`, otherwise an OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *({p} if isinstance(p, bytes) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = TrigramQuery(True, frozenset())
# Analysis result for a subexpression: the exact set of strings it can match, or a fallback query.
MatchInfo = set[bytes] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for `pattern` under `re.ASCII`; `MATCH_ALL` if it requires no trigram."""
    return _as_query(_analyze_sequence(parse(pattern, re.ASCII)))


class TrigramIndex:
    """Inverted index from each of the `trigrams` to the sorted indices of texts containing it."""

    def __init__(self, texts: pa.LargeStringArray, trigrams: set[bytes]):
        self._n_texts = len(texts)
        data, offsets = utf8_bytes(texts)
        padded = data.tobytes().lower() + bytes(4)
        codes = np.ndarray(len(data), "<u4", padded, strides=(1,)) & np.uint32(0xFFFFFF)
        target_codes = np.array(
            [_encode_trigram(trigram) for trigram in trigrams], np.uint32
        )
        is_target_prefix = np.zeros(2**16, bool)
        is_target_prefix[target_codes & 0xFFFF] = True
        positions = np.flatnonzero(is_target_prefix.take(codes & 0xFFFF))
        positions = positions[np.isin(codes[positions], target_codes)]
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        entries = codes[positions].astype(np.int64) << 32 | text_indices
        self._entries = np.sort(
            np.unique(entries[positions + 3 <= offsets[text_indices + 1]])
        )

    def postings(self, trigram: bytes) -> np.ndarray:
        code = _encode_trigram(trigram)
        start, end = self._entries.searchsorted([code << 32, code + 1 << 32])
        return self._entries[start:end] & 0xFFFFFFFF

    def candidates(self, query: TrigramQuery | bytes) -> set[int]:
        """Return the indices of the texts that match `query`."""
        if isinstance(query, bytes):
            return set(self.postings(query).tolist())
        if not query.needs_all:
            return set().union(*map(self.candidates, query.parts))
        matches = set(range(self._n_texts))
        for part in query.parts:
            if not matches:
                break
            matches &= self.candidates(part)
        return matches


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


def _all_of(parts: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _as_query(known: MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    """Concatenate the exact sets of adjacent nodes while their cross product stays small."""
    segments, exact_set = [], {b""}
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            segments, exact_set = [*segments, exact_set, info], {b""}
        elif len(exact_set) * len(info) > _MAX_EXACT_SET_SIZE:
            segments, exact_set = [*segments, exact_set], info
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in info}
    return _all_of(map(_as_query, [*segments, exact_set])) if segments else exact_set


def _analyze_node(opcode: int, argument) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case syntax.IN if len(argument) <= _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation([member] for member in argument)
        case syntax.BRANCH:
            return _analyze_alternation(argument[1])
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return MATCH_ALL


def _analyze_alternation(branches: Iterable) -> MatchInfo:
    branch_infos = [_analyze_sequence(branch) for branch in branches]
    if any(isinstance(info, TrigramQuery) for info in branch_infos):
        return _any_of(map(_as_query, branch_infos))
    return set().union(*branch_infos)


def _analyze_repeat(min_count: int, max_count: int, body: Iterable[tuple]) -> MatchInfo:
    if (min_count, max_count) == (0, 1):
        return _analyze_alternation([body, []])
    # Repetitions beyond the third add no new trigrams.
    info = _analyze_sequence(list(body) * min(min_count, 3))
    return info if min_count == max_count <= 3 else _as_query(info)
