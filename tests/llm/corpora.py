"""Small test corpora. All texts, languages and insults are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.snapshots import make_arrow_table

TEXT_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ro", "na", "ke", "lu"],
    "bb": ["sch", "ung", "ber", "ein", "öt", "zü", "ach", "en"],
    "cc": ["пра", "ви", "до", "ско", "не", "жи", "ту", "ла"],
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random words built from the given language's syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


LONG_TEXT = generate_text(random.Random(0), 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "\x00 nul\x1c and\u00a0other\u2028blanks\u3000 \x85 end\n",
    "İstanbul ÉLAN straße ΟΔΟΣ e\u0301. ×, ÿ, 中文字 😀😀",
    "12345 ... 67",
    "it's 'tis don't  <|endoftext|> a<|endoftext|>b <|startoftext|> <|endoftext",
    "x" * 5000,
    "same text in several rows",
    "same text in several rows",
    LONG_TEXT,
]
# The edge-case texts, plus a duplicate row, one ID with two texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, "same text in several rows"),
    (3, "another text under a used id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the least id"),
]


def write_corpus(
    corpus_dir: Path, docs: Iterable[tuple] = (), labels: Iterable[tuple] = ()
) -> str:
    """Write documents, labels and an empty embeddings table, and return the corpus path."""
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), corpus_dir / "labels.parquet"
    )
    pq.write_table(make_vector_table([]), corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


def make_vector_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
