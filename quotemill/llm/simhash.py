"""Near-duplicate detection with SimHash (Charikar, 2002), blocking on per-segment bit counts."""

from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, struct
from xxhash import xxh64_intdigest

from quotemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    with_text_batch_columns,
)
from quotemill.llm.corpus import content_digest
from quotemill.operators.components import connected_components
from quotemill.operators.joins import join_lookup
from quotemill.workspace import materialize, materialize_measured

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates, is
    joined with spaces and hashed with XXH64; a text with fewer than `shingle_words` words forms one
    shingle. A bit is set if it is set in over half the hashes, so null or blank text gives zero.
    """

    def compute_fingerprints(texts: pa.LargeStringArray) -> list[np.ndarray]:
        return [_compute_majority_bits(*_hash_shingles(texts, shingle_words))]

    return with_text_batch_columns(docs, "fingerprint BIGINT", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, the text's `digest`, `fingerprint` and `component_id` for every row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the minimum id in the connected component. Fingerprints are deduplicated
    first, so a group of exact duplicates costs no more than one document.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows each appear
    in the output. `component_id` is null only if every id in the component is null. Extra columns
    are ignored. Empty input returns no rows.
    """
    keyed = docs.select("doc_id", "text", content_digest().alias("digest"))
    fingerprints = materialize(
        with_fingerprint(keyed, shingle_words).drop("text"), "fingerprints"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        expr("min(doc_id) least"), expr("count(*) n_rows")
    )
    nodes = materialize(nodes, "nodes")

    root_edges = connected_components(
        find_similar_fingerprint_pairs(nodes, max_distance)
    )
    members = root_edges.selectExpr(
        "explode(array(member, root)) AS fingerprint", "root"
    ).distinct()
    connected_nodes = materialize(members.join(nodes, "fingerprint"), "linked")
    min_doc_ids = connected_nodes.groupBy("root").agg(F.min("least").alias("reached"))
    node_labels = join_lookup(connected_nodes, min_doc_ids, ["root"]).select(
        "fingerprint", "reached"
    )
    # Most documents have no exact or near duplicate, so they use their own id as the component id.
    duplicate_nodes = nodes.join(node_labels, "fingerprint", "left").filter(
        "n_rows > 1 OR reached IS NOT NULL"
    )
    components = duplicate_nodes.selectExpr(
        "fingerprint", "coalesce(reached, least) AS component_id"
    )
    return join_lookup(fingerprints, components, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "digest",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Distinct texts that share the minimum id are
    all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    join_key = f"key_{uuid4().hex}"
    dedup_flags = groups.groupBy(struct("doc_id", "digest").alias(join_key)).agg(
        expr("count(*) > 1 AS repeated"), expr("any(doc_id <=> component_id) AS stays")
    )
    duplicate_keys, n_keys_to_deduplicate = materialize_measured(
        dedup_flags.filter("repeated OR NOT stays"), "duplicates", count_if("stays")
    )
    keyed = docs.withColumn(
        join_key, struct("doc_id", content_digest().alias("digest"))
    )
    deduplicated = join_lookup(
        keyed, duplicate_keys.select(join_key), [join_key], "left_anti"
    )
    if n_keys_to_deduplicate:
        exact_duplicates = join_lookup(
            keyed,
            duplicate_keys.filter("stays").select(join_key),
            [join_key],
            "left_semi",
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([join_key]))
    return deduplicated.drop(join_key)


def find_similar_fingerprint_pairs(
    nodes: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return all `fingerprint` pairs (`member` > `root`) within Hamming distance `max_distance`.

    A fingerprint's per-segment bit counts define a cell in an integer grid. Flipping a bit moves it
    by one step, so the Manhattan distance between cells is a lower bound on the Hamming distance.
    Candidates are generated by expanding each side by half of `max_distance` and joining on the
    cell, then filtered by exact Hamming distance.

    Shorter segments tighten the bound: two random fingerprints are candidates with probability
    about 2e-11 at two bits per segment, versus 4e-7 at four. The expansion grows as the number of
    segments to the power of half the distance, so it is practical for distances up to about four.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")
    cells = nodes.select("fingerprint", _grid_cell(segment_bits).alias("cell"))
    member_cells = _expand_to_neighbour_cells(
        cells, max_distance // 2, segment_bits
    ).toDF("member", "cell")
    root_cells = _expand_to_neighbour_cells(
        cells, (max_distance + 1) // 2, segment_bits
    ).toDF("root", "cell")
    # Force a sort-merge join: Spark estimates an exploded table's size from its input, and would
    # otherwise broadcast a table many times larger than the estimate.
    candidates = (
        member_cells.hint("merge").join(root_cells, "cell").filter("member > root")
    )
    return (
        candidates.filter(f"bit_count(member ^ root) <= {max_distance}")
        .drop("cell")
        .distinct()
    )


def _grid_strides(segment_bits: int) -> list[int]:
    """Return the strides that encode a cell's bit counts as digits in base `segment_bits + 1`."""
    return [(segment_bits + 1) ** segment for segment in range(64 // segment_bits)]


def _grid_cell(segment_bits: int) -> Column:
    digits = (
        f"bit_count(shiftrightunsigned(fingerprint, {segment * segment_bits})"
        f" & {2**segment_bits - 1}) * {stride}L"
        for segment, stride in enumerate(_grid_strides(segment_bits))
    )
    return expr(" + ".join(digits))


def _expand_to_neighbour_cells(
    cells: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Pair each fingerprint with every cell within Manhattan distance `radius` of its own."""
    neighbour_exprs = [
        f"IF(cell DIV {stride}L % {segment_bits + 1} != {boundary}, cell {sign} {stride}L, NULL)"
        for stride in _grid_strides(segment_bits)
        for sign, boundary in (("-", 0), ("+", segment_bits))
    ]
    neighbour_cell = expr(f"explode(array(cell, {', '.join(neighbour_exprs)})) AS cell")
    for step in range(radius):
        cells = cells.select("fingerprint", neighbour_cell).filter("cell IS NOT NULL")
        cells = cells.distinct() if step else cells
    return cells


def _hash_shingles(
    texts: pa.LargeStringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offset into it."""
    normalized = [
        b" ".join(text.lower().split())
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_words = np.array([text.count(b" ") + 1 if text else 0 for text in normalized])
    joined = b" ".join([b"", *filter(None, normalized), b""])
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))

    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_word_idx = expand_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = space_offsets[first_word_idx] + 1
    ends = space_offsets[first_word_idx + np.repeat(widths, n_shingles)]
    shingles = [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )
    return hashes, lengths_to_offsets(n_shingles)


def _compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, using a histogram per byte."""
    n_texts = len(offsets) - 1
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=n_texts * 256).reshape(n_texts, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
