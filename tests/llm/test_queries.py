"""Test the built-in corpus queries and the pipeline on sample data and empty tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    multiset,
    make_random_text,
)
from tests.llm.test_host_quality import reference_signals
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_packing import validate_and_get_fills, reference_best_fit
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_token_counts import reference_token_ids
from tests.llm.test_toxicity import reference_score
from tests.made_up import make_df
from tickgrove.llm import queries, queries_sql
from tickgrove.llm.tables import TABLE_SCHEMAS, read_table
from tickgrove.llm.tokenizer import pack_ids
from tickgrove.llm.toxicity import fit_toxicity
from tickgrove.session import get_checkpoint_root

QUERIES = [
    queries.archived_pages,
    queries.url_verdicts,
    queries.token_counts,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.near_copy_groups,
    queries.secret_findings,
    queries.quality_verdicts,
    queries.packed_sequences,
    queries.training_sequences,
    queries.toxicity_scores,
    queries.near_duplicate_embeddings,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_df(spark, schema, tables.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(Path(sample_dir, "documents.parquet")).to_pylist()
    }


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.url_verdicts, queries.benchmark_leaks]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_revisit_reports_payload_size_and_digest_of_original_response(spark, tmp_path):
    html = "<p>made up</p>" * 10
    size_and_digest = len(html), hashlib.sha256(html.encode()).hexdigest()
    pages_df = queries.archived_pages(
        spark,
        write_tables(spark, tmp_path, pages=[(2, "a://b", html), (1, None, html)]),
    )
    assert_same_rows(
        pages_df,
        [(1, *size_and_digest, "response", None), (2, *size_and_digest, "revisit", 1)],
    )


def test_token_counts(spark, sample_dir, texts):
    counts = {
        doc_id: len(reference_token_ids(queries.COUNTING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 2048)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir).drop("n_chunks"), expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_near_copy_groups(spark, sample_dir, texts):
    assert_same_rows(
        queries.near_copy_groups(spark, sample_dir),
        reference_components(list(texts.items()), 3, 90),
    )


def test_secret_findings(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[3] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)


def test_quality_verdicts(spark, sample_dir, texts):
    expected = [
        (doc_id, *(signals := reference_signals(text)), not signals[-1])
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [row[:8] for row in queries.quality_verdicts(spark, sample_dir).collect()],
        expected,
    )


def test_packed_sequences(spark, sample_dir, texts):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    token_ids = {
        doc_id: reference_token_ids(queries.PACKING_TOKENIZER, text) + [2]
        for doc_id, text in texts.items()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(pack_ids(token_ids[row.doc_id][row.start :][: row.length]))
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, token_ids.values()))
    assert sorted(validate_and_get_fills(pieces, 1024)) == reference_best_fit(
        [row.length for row in pieces], 1024
    )


def test_training_sequences_contain_token_ids_of_every_document(
    spark, sample_dir, texts
):
    actual, expected = [], []
    for row in queries.training_sequences(spark, sample_dir).collect():
        byte_offsets = [4 * offset for offset in row.offsets] + [len(row.ids)]
        actual += [
            (doc_id, row.ids[start:end])
            for doc_id, start, end in zip(row.doc_ids, byte_offsets, byte_offsets[1:])
        ]
    for doc_id, text in texts.items():
        token_ids = reference_token_ids(queries.PACKING_TOKENIZER, text) + [2]
        expected += [
            (doc_id, pack_ids(token_ids[max(end - 1024, 0) : end]))
            for end in range(len(token_ids), 0, -1024)
        ]
    assert multiset(actual) == multiset(expected)


def test_toxicity_scores_match_reference(spark, larger_dir):
    docs_df = read_table(spark, larger_dir, "documents")
    model = fit_toxicity(docs_df, queries.training_labels(spark, larger_dir))
    rows = (
        queries.toxicity_scores(spark, larger_dir)
        .join(docs_df.filter(~docs_df.text.rlike('["“”„«»]')), "doc_id")
        .collect()
    )
    assert sum(row.predicted for row in rows) > 20
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(row.text, model) for row in rows]
    )


def test_toxicity_model_generalizes_to_held_out_documents(spark, larger_dir):
    labelled_df = queries.toxicity_scores(spark, larger_dir).join(
        spark.read.parquet(f"{larger_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = multiset(
        labelled_df.filter("held_out").select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] > 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insult and the password are synthetic test data.
    original_text = make_random_text("original", 300)
    benchmark_text = make_random_text("item", 20)
    filler_text = make_random_text("rest", 30)
    texts_by_id = {
        1: f"{original_text}. You idiot, you total moron!",
        2: original_text,
        3: apply_random_edits(original_text, 0, 2),
        4: f"{make_random_text('leak', 500)} {benchmark_text}",
        5: f"{filler_text} password=madeup123",
    }
    data_dir = write_tables(spark, tmp_path, benchmark=[(1, benchmark_text)])
    schema = "doc_id long, text string, n_chars long"
    docs_df = documents(
        spark, [(*row, -1) for row in (*texts_by_id.items(), *EDGE_CASE_ROWS)], schema
    )
    input_dtypes = docs_df.dtypes
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_dtypes
        doc_ids_per_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 900").collect())
        )
    assert doc_ids_per_stage == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]
    expected = [
        (2, original_text, -1),
        (5, f"{filler_text} [REDACTED]", len(filler_text) + 11),
        *((*row, -1) for row in set(EDGE_CASE_ROWS)),
    ]
    assert multiset(docs_df) == multiset(documents(spark, expected, schema))
    pieces_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir)
    assert multiset(pieces_df.filter("piece = 0").select("doc_id")) == multiset(
        docs_df.select("doc_id")
    )


def test_pipeline_leaves_no_secrets_in_checkpoint_dir(spark, tmp_path):
    # The password is synthetic test data.
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(1, f"{make_random_text('secret', 30)} password=madeup123")],
    )
    checkpoint_root = Path(get_checkpoint_root(spark))
    existing_paths = set(checkpoint_root.rglob("*"))
    assert corpus_pipeline.run(spark, data_dir).count() == 1
    for path in filter(Path.is_file, set(checkpoint_root.rglob("*")) - existing_paths):
        content = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        assert "madeup123" not in str(content)
