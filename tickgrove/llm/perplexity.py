"""Score documents with a hierarchical Pitman-Yor language model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickgrove.llm.batches import find_run_starts, slice_text_batches
from tickgrove.llm.bigram_cells import (
    CELL_SCHEMA,
    Codebook,
    PairPartitioner,
    ValueLookup,
    WordValueLookup,
    iter_cells,
    from_cell,
    hash_pairs,
    tokenize_texts,
    decompress_columns,
)
from tickgrove.llm.pitman_yor import (
    REPEATED,
    SEATING,
    SINGLE,
    SLICE_BYTES,
    LanguageModel,
)
from tickgrove.llm.scratch import broadcast_if_small, scratch_space
from tickgrove.llm.text import sanitize_text

# Score the shards in several passes so that only a fraction of the tokens is in shuffle files at any time.
_NUM_PASSES = 3

_TOKENS, _DOCUMENTS = "tokens", "documents"
_TOKEN_CELL_SCHEMA = CELL_SCHEMA.append(pa.field("first_row", pa.int64())).append(
    pa.field("doc_ids", pa.list_(pa.int64()))
)

# Each shard emits partial sums per row, packed for the shuffle into one binary value per run of this many row ids.
_ROWS_PER_RUN = 1024
_SUM_DTYPES = {"n_tokens": "<i4", "n_known": "<i4", "base_score": "<f8", "score": "<f8"}
_PARTIAL_SUM_DTYPE = np.dtype([("row", "<i8"), *_SUM_DTYPES.items()])
_TOTALS_SCHEMA = (
    "row long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row of ``docs`` (``doc_id, text``).

    ``score`` is the log10 probability of the whole text, where a token's probability is its predictive probability
    averaged over the model's samples. ``base_score`` is the same under an add-one smoothed unigram baseline.
    ``n_known`` counts the in-vocabulary tokens. A null or empty text consists of just the end-of-text token. Long texts
    are not truncated, and an empty input returns no rows.
    """
    codebook = Codebook(model.words, model.settings.frequent_words)
    partitioner = PairPartitioner(_TOKENS, model.shards, model.settings.fan_out)
    with scratch_space(docs.sparkSession) as scratch:
        partitioned = scratch.save(_partition_tokens(docs, codebook, partitioner))
        tokens = partitioned.where(F.col("kind") == _TOKENS).select(*CELL_SCHEMA.names)
        if partitioner.shards > partitioner.fan_out:
            tokens = scratch.save(partitioner.finish(tokens))
        # Split oversized shards, caused by a very frequent pair or a corpus much larger than the training corpus.
        part_counts = F.ceil(F.sum("size") / (2 * model.settings.shard_tokens)).alias(
            "parts"
        )
        part_counts = broadcast_if_small(
            scratch.save(tokens.groupBy("shard").agg(part_counts))
        )
        tokens = tokens.join(part_counts, "shard").withColumn(
            "part", F.pmod(F.xxhash64("least_value"), "parts")
        )
        pairs = model.pairs.join(part_counts, "shard").withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        cells_by_pass = (
            tokens.unionByName(pairs).where(F.col("shard") % _NUM_PASSES == pass_index)
            for pass_index in range(_NUM_PASSES)
        )
        with WordValueLookup(model.words, model.unknown, codebook) as word_lookup:
            partial_sums = [
                scratch.save(_score_cells(cells, model, word_lookup))
                for cells in cells_by_pass
            ]
        totals = (
            reduce(DataFrame.union, partial_sums)
            .groupBy("run")
            .applyInArrow(_sum_partials, _TOTALS_SCHEMA)
        )
        doc_ids = partitioned.select("first_row", F.posexplode("doc_ids")).selectExpr(
            "first_row + pos AS row", "col AS doc_id"
        )
        perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
        return scratch.result(
            doc_ids.join(totals, "row").select("doc_id", *_SUM_DTYPES, perplexity)
        )


def _partition_tokens(
    docs: DataFrame, codebook: Codebook, partitioner: PairPartitioner
) -> DataFrame:
    """For each slice of rows, emit its document ids and its token cells, with each token's row id as the value."""

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words, tokens, lengths = tokenize_texts(batch["text"])
            codes = codebook.encode(words)[tokens]
            row_ids = batch["row"].to_numpy()
            doc_ids_record = {
                "kind": _DOCUMENTS,
                "first_row": row_ids[0],
                "doc_ids": batch["doc_id"].to_pylist(),
            }
            cells = partitioner.deal(
                np.roll(codes, 1), codes, np.repeat(row_ids, lengths)
            )
            yield pa.RecordBatch.from_pylist(
                [doc_ids_record, *cells], _TOKEN_CELL_SCHEMA
            )

    indexed_docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        sanitize_text().alias("text"),
    )
    return indexed_docs.mapInArrow(
        partition_batches, from_arrow_schema(_TOKEN_CELL_SCHEMA)
    )


def _score_cells(
    cells: DataFrame, model: LanguageModel, word_lookup: WordValueLookup
) -> DataFrame:
    """Score each shard's tokens and return the packed per-row partial sums as ``run, shares``."""
    settings = model.settings
    unigram_total = model.tokens + model.vocabulary + 1
    backoff_cols = slice(1, 1 + settings.samples)
    parent_cols = slice(1 + settings.samples, None)

    def score_group(group: pa.Table, lookup: ValueLookup) -> pa.Table:
        known_pairs, discounted_counts = _discounted_counts(group, settings.discount)
        partial_sums = [np.empty(0, _PARTIAL_SUM_DTYPE)]
        for contexts, words, row_ids in map(from_cell, iter_cells(group, _TOKENS)):
            context_values = lookup(contexts)
            word_values = lookup(words)
            pair_counts = discounted_counts[
                known_pairs.get_indexer(hash_pairs(contexts, words))
            ]
            backoff_probs = (
                np.einsum(
                    "ij,ij->i",
                    context_values[:, backoff_cols],
                    word_values[:, parent_cols],
                )
                / settings.samples
            )
            log_probs = np.log10(
                pair_counts / (settings.concentration + context_values[:, 0])
                + backoff_probs
            )
            token_metrics = (
                np.ones(len(row_ids)),
                word_values[:, 0] > 0,
                np.log10((word_values[:, 0] + 1) / unigram_total),
                log_probs,
            )
            starts = find_run_starts(row_ids)
            partial_sums.append(
                np.rec.fromarrays(
                    [row_ids[starts], *np.add.reduceat(token_metrics, starts, axis=1)],
                    _PARTIAL_SUM_DTYPE,
                )
            )
        return _group_partials_by_run(np.concatenate(partial_sums))

    return word_lookup.apply(
        cells, ["shard", "part"], _TOKENS, score_group, "run long, shares binary"
    )


def _group_partials_by_run(partial_sums: np.ndarray) -> pa.Table:
    run_ids = partial_sums["row"] // _ROWS_PER_RUN
    starts = find_run_starts(run_ids)
    offsets = (
        np.append(starts, len(partial_sums)) * _PARTIAL_SUM_DTYPE.itemsize
    ).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(partial_sums)],
    )
    return pa.table({"run": run_ids[starts], "shares": packed})


def _sum_partials(run: pa.Table) -> pa.Table:
    partial_sums = np.frombuffer(
        b"".join(run["shares"].to_pylist()), _PARTIAL_SUM_DTYPE
    )
    row_offsets = partial_sums["row"] % _ROWS_PER_RUN
    distinct_offsets = np.flatnonzero(np.bincount(row_offsets))
    totals = {
        name: np.bincount(row_offsets, partial_sums[name])[distinct_offsets]
        for name in _SUM_DTYPES
    }
    counts = {name: totals[name].astype(np.int64) for name in ("n_tokens", "n_known")}
    return pa.table(
        {
            "row": run["run"][0].as_py() * _ROWS_PER_RUN + distinct_offsets,
            **totals,
            **counts,
        }
    )


def _discounted_counts(group: pa.Table, discount: float) -> tuple[pd.Index, np.ndarray]:
    """Return an index of a shard's pair hashes and each pair's ``customers - discount * mean tables``.

    The counts end with an extra 0, which unseen pairs (index -1) resolve to.
    """
    keys, counts = [np.empty(0, np.uint64)], []
    table_samples = [
        decompress_columns(cell["data"], 1, cell["size"])[0]
        for cell in iter_cells(group, SEATING)
    ]
    for kind in (SINGLE, REPEATED):
        for contexts, words, customers in map(from_cell, iter_cells(group, kind)):
            keys.append(hash_pairs(contexts, words))
            counts.append(
                customers
                - discount * (np.mean(table_samples, axis=0) if kind == REPEATED else 1)
            )
    return pd.Index(np.concatenate(keys)), np.concatenate([*counts, [0]])
