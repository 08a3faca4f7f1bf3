"""Exact token counts for documents of any length, computed by encoding overlapping chunks and aligning them.

A chunk's encoding can be wrong near its edges, where a word or special token may be split. Adjacent chunks are merged
at a position in their overlap only if it is a provably stable boundary:

* both encodings start a new pre-token there, and BPE merges never cross pre-tokens;
* both have the same ids and offsets for the complete pre-tokens before and after it;
* those pre-tokens are further from the chunk edges than the length of the longest special token.

The left chunk is then correct up to that position, because pre-tokenizers look ahead by less than one pre-token, and
the right chunk is correct from there on, because they don't look behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Encoding

from tickgrove.llm.batches import slice_text_batches
from tickgrove.llm.scratch import broadcast_if_small, scratch_space
from tickgrove.llm.text import content_digest, bind_once, sanitize_text
from tickgrove.llm.tokenizer import ID_BYTES, Encoder, BroadcastTokenizer, pack_ids
from tickgrove.operators.keyed import prepare_for_skew_join
from tickgrove.session import get_partition_count

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64

_OVERLAP_GROWTH_FACTOR = 8
_SLICE_BYTES = 2**21
_DOC_KEY_COLUMNS = ["doc_id", "content", "n_bytes"]

# ``head`` and ``tail`` map the hash of each boundary in an overlap to the number of the chunk's tokens before it.
_ENCODED_SCHEMA = (
    "doc_id long, content binary, n_bytes long, chunk int, chunks int, tokens long,"
    "head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, n_chunks, overlap_chars`` for each row of ``docs_df`` (``doc_id, text``).

    ``n_tokens`` equals the count from encoding the whole text with the ``tokenizers`` file, without adding special
    tokens. Chunks of long documents are distributed across the cluster. If any overlap has no stable boundary, the
    document is re-chunked with overlaps eight times as wide, until it aligns or fits in a single chunk. Null and empty
    texts have zero tokens. Empty input returns no rows.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    spark = docs_df.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    text = sanitize_text()
    texts_df = pending_df = docs_df.select(
        F.col("doc_id").cast("long"),
        content_digest(text).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    result_dfs = []
    with scratch_space(spark) as scratch:
        while True:
            chunks_df = _split_into_chunks(
                pending_df, max(chunk_chars, 2 * overlap_chars), overlap_chars
            )
            merged_df = scratch.save(
                _merge_chunk_counts(
                    scratch.save(_encode_chunks(chunks_df, tokenizer, overlap_chars))
                )
            )
            result_dfs.append(
                merged_df.where("n_tokens IS NOT NULL").withColumn(
                    "overlap_chars", F.lit(overlap_chars)
                )
            )
            unaligned_df = merged_df.where("n_tokens IS NULL").select("content")
            if unaligned_df.isEmpty():
                return scratch.result(
                    reduce(DataFrame.unionByName, result_dfs).drop("content")
                )
            pending_df = texts_df.join(
                broadcast_if_small(unaligned_df.distinct()), "content", "left_semi"
            )
            overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks extending ``overlap_chars`` into each neighbour. Only long texts are shuffled."""

    def add_overlaps(segments: Column) -> Column:
        def build_chunk(segment: Column, index: Column) -> Column:
            prefix = F.right(F.get(segments, index - 1), F.lit(overlap_chars))
            suffix = F.left(F.get(segments, index + 1), F.lit(overlap_chars))
            text = F.concat_ws("", prefix, segment, suffix)
            return F.struct(
                index.alias("chunk"),
                F.size(segments).alias("chunks"),
                text.alias("text"),
            )

        return F.transform(segments, build_chunk)

    is_long = F.col("n_bytes") > chunk_chars
    # A remainder no longer than the overlap stays in the previous segment, so that all overlaps have the same width.
    segments = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{chunk_chars}}}+(?:.{{1,{overlap_chars}}}+\z)?"), 0
    )
    short_df = texts_df.where(~is_long).select(
        *_DOC_KEY_COLUMNS, F.lit(0).alias("chunk"), F.lit(1).alias("chunks"), "text"
    )
    chunked_df = texts_df.where(is_long).select(
        *_DOC_KEY_COLUMNS, F.inline(bind_once(segments, add_overlaps))
    )
    return short_df.unionByName(
        chunked_df.repartition(get_partition_count(texts_df.sparkSession))
    )


def _encode_chunks(
    chunks_df: DataFrame, tokenizer: BroadcastTokenizer, overlap_chars: int
) -> DataFrame:
    schema = StructType.fromDDL(_ENCODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            rows = batch.to_pylist()
            for row, ids in zip(rows, encoder.ids(batch["text"])):
                row["tokens"] = len(ids) // ID_BYTES
                if row["chunk"] > 0:
                    row["head"] = _find_head_boundaries(
                        encoder, row["text"], overlap_chars
                    )
                if row["chunk"] < row["chunks"] - 1:
                    row["tail"] = _find_tail_boundaries(
                        encoder, row["text"], overlap_chars, row["tokens"]
                    )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return chunks_df.mapInArrow(encode_batches, schema)


def _find_head_boundaries(
    encoder: Encoder, text: str, overlap_chars: int
) -> dict[int, int]:
    return _find_boundaries(
        encoder.head(text, 2 * overlap_chars),
        0,
        2 * overlap_chars,
        encoder.longest_added_token,
    )


def _find_tail_boundaries(
    encoder: Encoder, text: str, overlap_chars: int, token_count: int
) -> dict[int, int]:
    encoding, tail_start = encoder.tail(text, 2 * overlap_chars)
    boundaries = _find_boundaries(
        encoding,
        len(text) - 2 * overlap_chars - tail_start,
        2 * overlap_chars,
        encoder.longest_added_token,
    )
    return {
        boundary_hash: token_count - len(encoding) + index
        for boundary_hash, index in boundaries.items()
    }


def _find_boundaries(
    encoding: Encoding, region_start: int, region_chars: int, margin: int
) -> dict[int, int]:
    """Map the hash of each adjacent pair of complete pre-tokens in a region to the token index of their boundary."""
    ids = encoding.ids
    offsets = encoding.offsets
    word_ids = encoding.word_ids
    word_starts = [i for i in range(1, len(ids)) if word_ids[i] != word_ids[i - 1]]
    boundaries = {}
    for start, boundary, end in zip(word_starts, word_starts[1:], word_starts[2:]):
        positions = [
            offsets[start][0] - region_start,
            offsets[boundary][0] - region_start,
            offsets[end - 1][1] - region_start,
        ]
        if margin < positions[0] < positions[1] < positions[2] < region_chars - margin:
            boundaries[
                xxhash.xxh3_64_intdigest(
                    pack_ids([*positions, boundary - start, *ids[start:end]])
                )
                >> 1
            ] = boundary
    return boundaries


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Aggregate chunk counts into ``n_tokens`` per document row, or null if any overlap has no common boundary."""
    chunk_window = Window.partitionBy("content").orderBy("chunk")
    chunked_df = encoded_df.where("chunks > 1")
    overlaps_df = chunked_df.dropDuplicates(["content", "chunk"]).withColumn(
        "left", F.lag("tail").over(chunk_window)
    )
    boundary_hash = F.array_min(
        F.array_intersect(F.map_keys("left"), F.map_keys("head"))
    )
    # For each overlap, add the left chunk's tokens before the boundary and subtract the right chunk's tokens before it.
    overlap_delta = F.when(
        F.col("chunk") > 0, F.col("left")[boundary_hash] - F.col("head")[boundary_hash]
    ).otherwise(0)
    token_delta = overlap_delta + F.when(
        F.col("chunk") == F.col("chunks") - 1, F.col("tokens")
    ).otherwise(0)
    totals_df = overlaps_df.groupBy("content").agg(
        F.when(F.every(token_delta.isNotNull()), F.sum(token_delta)).alias("tokens")
    )
    long_docs_df = (
        chunked_df.where("chunk = 0")
        .drop("tokens")
        .join(prepare_for_skew_join(totals_df), "content")
    )
    all_docs_df = encoded_df.where("chunks = 1").unionByName(long_docs_df)
    return all_docs_df.select(
        *_DOC_KEY_COLUMNS,
        F.col("tokens").alias("n_tokens"),
        F.col("chunks").alias("n_chunks"),
    )
