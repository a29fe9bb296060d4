"""Jobs that run each operator on a full corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from quotemill.llm.corpus import Corpus
from quotemill.llm.language import fit_language_model, with_language
from quotemill.llm.likelihood import fit_masked_model, with_pseudo_likelihood
from quotemill.llm.mixing import build_mixing_plan, cyclic_weights
from quotemill.llm.neighbours import VectorIndex
from quotemill.llm.packing import PackingSettings, pack_by_retrieval
from quotemill.llm.quality import fit_quality_model, grades_from_labels, with_quality
from quotemill.llm.rules import apply_quality_rules
from quotemill.llm.secret_scan import BASE_RULES, with_secrets
from quotemill.llm.simhash import find_near_duplicate_groups
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.tokenizer import resolve_tokenizer_path

MIN_TAIL_PROBABILITY = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingSettings(separator_id=1, window=2048)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = Corpus(spark, data_dir).embeddings()
    return VectorIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = Corpus(spark, data_dir).documents().withColumn("held_out", held_out)
    predictions = with_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the full corpus."""
    docs = Corpus(spark, data_dir).documents()
    scored = with_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely good and non-toxic."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    graded = with_quality(
        docs, fit_quality_model(docs, grades_from_labels(corpus.labels()))
    )
    is_accepted = col("tail_probability") >= MIN_TAIL_PROBABILITY
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", is_accepted.alias("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = Corpus(spark, data_dir).documents()
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans per document, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    return with_secrets(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document (`taken`) for a mix 1.5x the corpus size."""
    docs = Corpus(spark, data_dir).documents()
    plan = build_mixing_plan(
        docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the quality rules; very short or repetitive ones always fail."""
    failed_expr = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    return apply_quality_rules(Corpus(spark, data_dir).documents()).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{failed_expr} AS base_failed",
        f"kept AND NOT {failed_expr} AS kept",
        "quality_probability",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counts = count_tokens(
        Corpus(spark, data_dir).documents(), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    docs = Corpus(spark, data_dir).documents()
    sequences = pack_by_retrieval(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING
    )
    checksum = "crc32(substring(token_ids, 4 * offset + 1, 4 * length)) AS ids_crc32"
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        *("doc_id", "start", "length", checksum, "doc_tokens"),
        *("sequence_id", "offset", "copy", "score"),
    )
