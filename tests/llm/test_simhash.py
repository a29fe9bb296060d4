"""Test SimHash fingerprints, similar pairs and groups against brute-force implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotemill.llm import jobs
from quotemill.llm.simhash import (
    drop_near_duplicates,
    find_similar_fingerprint_pairs,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - 2**64 * (value >> 63)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (n for n, value in docs_with_id if value in groups[simhash]),
                default=None,
            ),
        )
        for (doc_id, _), simhash in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_on_edge_cases_and_incremental_edits(documents):
    rng = random.Random(1)
    words = generate_text(rng, 1500).split()
    rows = list(EDGE_CASE_ROWS)
    for doc_id in rng.sample(range(100, 160), 60):
        words[rng.randrange(len(words))] = "edited"
        rows.append((doc_id, " ".join(words)))
    expected = expected_groups(rows)
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    assert_rows_equal(
        find_near_duplicate_groups(documents(rows)).drop("digest"),
        [(doc_id, signed(value), group) for doc_id, value, group in expected],
    )


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = expected_groups(read_rows(sample_dir, "documents", "doc_id", "text"))
    actual = jobs.near_duplicates(spark, sample_dir)
    assert_rows_equal(
        actual, [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected]
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits", [(0, 2), (1, 32), (2, 2), (3, 4), (4, 8)]
)
def test_finds_all_pairs_within_hamming_distance(frame, max_distance, segment_bits):
    rng, values = random.Random(2), set()
    for base_fingerprint in 0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64):
        for _ in range(60):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 30, 31, 32, 33, 62, 63], rng.randint(0, 4)
            )
            values.add(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = frame(
        "fingerprint BIGINT", [(signed(value),) for value in values]
    )
    similar_pairs = (
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    expected = [
        tuple(sorted(map(signed, pair), reverse=True)) for pair in similar_pairs
    ]
    assert_rows_equal(
        find_similar_fingerprint_pairs(fingerprints_df, max_distance, segment_bits),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    text = generate_text(random.Random(3), 50)
    rows = [
        (7, text),
        (5, text.upper()),
        (5, text.upper()),
        (9, "other"),
        (2, None),
        (3, " "),
    ]
    docs = documents([*rows, (None, text), (None, "without an id")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "digest"), [(n, "extra") for n in (None, 2, 5, 9)]
    )
