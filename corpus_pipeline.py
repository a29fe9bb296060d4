"""Convert raw documents into packed training sequences in five materialized stages."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quotemill.llm import jobs
from quotemill.llm.corpus import Corpus
from quotemill.llm.mixing import mix_sources, cyclic_weights
from quotemill.llm.packing import pack_by_retrieval
from quotemill.llm.quality import (
    fit_quality_model,
    grades_from_labels,
    select_by_quality,
)
from quotemill.llm.secret_scan import mask_secrets
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.llm.tokenizer import resolve_tokenizer_path
from quotemill.session import build_session
from quotemill.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality or toxic documents using a classifier trained on the corpus labels."""
    model = fit_quality_model(docs, grades_from_labels(Corpus(spark, sf_dir).labels()))
    return select_by_quality(docs, model, min_probability=jobs.MIN_TAIL_PROBABILITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    source_weights = cyclic_weights(jobs.SOURCE_WEIGHTS)
    return mix_sources(docs, source_weights, jobs.MIX_BUDGET, jobs.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed training sequence, with its token IDs, `pieces` and `doc_ids`."""
    sequences = pack_by_retrieval(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.PACKING
    )
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
