"""Corpus pipeline from raw documents to a packed sequence layout: detoxify, deduplicate, decontaminate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last preserve their input columns. Null and empty texts pass every
filter, null ids are preserved, very long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.llm.decontamination import decontaminate
from tickgrove.llm.jaccard_join import remove_near_duplicate_docs
from tickgrove.llm.queries import sequence_layout, training_labels
from tickgrove.llm.scratch import scratch_space, write_table
from tickgrove.llm.secret_scan import REDACTED, redact_secrets
from tickgrove.llm.tables import read_table
from tickgrove.llm.toxicity import fit_toxicity, remove_toxic
from tickgrove.session import new_shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause-grammar toxicity model on the labelled corpus and drop the documents it flags."""
    return remove_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return remove_near_duplicate_docs(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars`` for the affected documents."""
    redacted = redact_secrets(docs, new_shared_path(spark, "secret-ledger"))
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token span, token checksum and position in a sequence."""
    return sequence_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output in the shared directory.

    Each intermediate output is deleted once the next is written or the run fails, so no secrets are left on disk.
    """
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_shared_path(spark, "corpus")
    with ExitStack() as previous_stack:
        for _, stage in filter_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(scratch_space(spark)).save(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        write_table(last_stage(spark, docs, sf_dir), output_path)
    return spark.read.parquet(output_path)
