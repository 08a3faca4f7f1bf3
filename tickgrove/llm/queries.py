"""Predefined ``(spark, data_dir)`` queries, each running one operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.llm.decontamination import find_contamination
from tickgrove.llm.embedding_dedup import embedding_groups
from tickgrove.llm.host_quality import assess_quality_by_host
from tickgrove.llm.jaccard_join import SimilaritySettings, similarity_components
from tickgrove.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tickgrove.llm.perplexity import score_documents
from tickgrove.llm.pitman_yor import fit_language_model
from tickgrove.llm.scratch import scratch_space
from tickgrove.llm.secret_rules import BASE_RULES
from tickgrove.llm.secret_scan import scan_secrets
from tickgrove.llm.tables import read_table
from tickgrove.llm.text import is_in_fold
from tickgrove.llm.token_counts import count_tokens
from tickgrove.llm.tokenizer import get_tokenizer_path
from tickgrove.llm.toxicity import fit_toxicity, score_toxicity
from tickgrove.llm.url_filter import ALLOW, BLOCK, classify_urls
from tickgrove.llm.warc_archive import WarcArchive
from tickgrove.llm.warc_files import read_warc_files, write_warc_files
from tickgrove.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE,
    RESPONSE,
    extract_header_field,
)
from tickgrove.session import new_shared_path

# Pages have no capture timestamp, so their records use the Unix epoch.
CAPTURED_AT = "1970-01-01T00:00:00Z"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages by content, export them as WARC files, and return per-page metadata read back from those files."""
    archive_dir = new_shared_path(spark, "web-archive")
    archive = WarcArchive(spark, archive_dir)
    archive.add_pages(read_table(spark, data_dir, "pages"), CAPTURED_AT)
    write_warc_files(archive.records(), f"{archive_dir}/warc")

    def header_field(name: str) -> Column:
        return extract_header_field(F.col("header"), name)

    with scratch_space(spark) as scratch:
        records_df = scratch.save(
            read_warc_files(spark, f"{archive_dir}/warc").select(
                header_field(PAGE_ID).cast("long").alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha2("payload", 256).alias("payload_digest"),
                header_field("WARC-Type").alias("record_type"),
                header_field(REFERS_TO_PAGE).cast("long").alias("refers_to"),
                F.coalesce(
                    header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
                ).alias("response_id"),
            )
        )
        payload_cols = ["payload_bytes", "payload_digest"]
        responses_df = records_df.filter(F.col("record_type") == RESPONSE).select(
            "response_id", *payload_cols
        )
        resolved_df = records_df.drop(*payload_cols).join(
            responses_df, "response_id", "left"
        )
        return scratch.result(
            resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")
        )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in `URL_RULES`. Unmatched pages are allowed."""
    rules_df = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules_df.toDF("host", "path", "verdict")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on the corpus with one seventh held out."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(7, 2)
    model = fit_language_model(
        docs_df.filter(~is_held_out), new_shared_path(spark, "language-model")
    )
    scores_df = score_documents(docs_df, model).withColumns(
        {"held_out": is_held_out, "train_tokens": F.lit(model.tokens).cast("long")}
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_components(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.9),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents into a new ledger, and return each one's finding counts per base rule and all finding spans."""
    findings_df = scan_secrets(
        read_table(spark, data_dir, "documents"),
        new_shared_path(spark, "secret-ledger"),
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether to keep it, based on its own and its source's failures."""
    return assess_quality_by_host(
        read_table(spark, data_dir, "documents"), host="source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences, with a token id checksum."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the sequences laid out by `packed_sequences`, with their token ids and document start offsets."""
    return assemble_sequences(
        pack_pieces(
            _tokenize_for_packing(read_table(spark, data_dir, "documents")),
            SEQUENCE_TOKENS,
        )
    )


def sequence_layout(docs_df: DataFrame) -> DataFrame:
    """Compute the `packed_sequences` output for any DataFrame of documents."""
    return pack_pieces(
        _tokenize_for_packing(docs_df)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar-based model trained on `training_labels`."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, training_labels(spark, data_dir))
    )
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("clauses").alias("n_clauses"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and whether to keep it."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the fifth held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _tokenize_for_packing(docs_df: DataFrame) -> DataFrame:
    return tokenize_pieces(
        docs_df, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def _is_held_out() -> Column:
    return is_in_fold(5, 0)
