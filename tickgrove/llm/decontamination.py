"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it, so the search estimates containment
instead: the fraction of the item's MinHash values that occur in the document (Koslicki and Zabeti, 2019). As in LSH
Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size, and each partition is tuned to its upper bound:

1. An item's signature is its ``k`` smallest shingle hashes, where ``k`` depends on its partition. Boilerplate shingles,
   such as a question template, are excluded where possible, because each would produce a cross product of the
   documents and items that contain it.
2. A document's signature is all its hashes up to the largest value indexed in any partition it is long enough to match.
   It grows with the document and gets sparser as the items get longer.
3. A pair is a candidate if the signatures share as many values as the threshold implies.
4. Candidates are verified by comparing the exact shingles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.bloom_cascade import build_bloom_filter
from tickgrove.llm.scratch import (
    ScratchSpace,
    broadcast_if_small,
    is_broadcastable,
    scratch_space,
)
from tickgrove.llm.text import (
    content_digest,
    bind_once,
    sequence_from_one,
    sanitize_text,
)
from tickgrove.operators.keyed import prepare_for_skew_join

log = logging.getLogger(__name__)

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)

_LETTERS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = f"[a-z0-9[{_LETTERS}&&[^{UNSPACED_SCRIPTS}]]]+|[{_LETTERS}]"
_PARTITION_COLUMNS = ["width", "upper_bound"]
_FILTER_ERROR_RATE = 0.001
_FILTER_BYTES = 8 * 2**20

# Signature values beyond the number a match may be missing, so that one coincidental phrase doesn't yield a candidate.
_EXTRA_SIGNATURE_VALUES = 3


@dataclass(frozen=True)
class ContainmentSettings:
    """Search settings. A document contains an item if it has at least ``threshold`` of its distinct word shingles.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. An item with fewer
    than ``shingle_words`` words, even just one, is a single shingle and matches wherever it occurs. There are no false
    negatives for an item whose signature has more values than a match may be missing; for longer items the false
    negative rate is below ``miss_probability``. A shingle that occurs in more than ``stock_items`` items is treated as
    boilerplate, which affects only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-24
    stock_items: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def required(self, size: Column) -> Column:
        """Return the minimum number of shared shingles needed to match an item of this size."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return F.ceil(size.cast("long") * ratio.numerator / ratio.denominator)

    def signature_length(self, upper_bound: Column, rare_fraction: Column) -> Column:
        """Return how many values to sample from the ``rare_fraction`` of an item's shingles that isn't boilerplate."""
        exact_bound = upper_bound - self.required(upper_bound)
        missing_fraction = F.try_divide(F.lit(1 - self.threshold), rare_fraction)
        probabilistic_bound = F.when(
            missing_fraction < 1,
            F.ceil(math.log(self.miss_probability) / F.log(missing_fraction)),
        )
        return (
            F.least(exact_bound, probabilistic_bound) + _EXTRA_SIGNATURE_VALUES
        ).cast("int")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each matching document and item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Null and empty texts never match, and the
    threshold is inclusive. Duplicate document rows produce duplicate matches; duplicate items are deduplicated.
    Texts are never truncated, and the result is empty if either input is empty.
    """
    with scratch_space(docs.sparkSession) as scratch:
        matches = broadcast_if_small(
            scratch.result(_find_matches(docs, items, settings, scratch))
        )
    return (
        docs.select("doc_id", content_digest(sanitize_text()).alias("content"))
        .join(matches, "content")
        .drop("content")
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    with scratch_space(docs.sparkSession) as scratch:
        contaminated = scratch.result(
            _find_matches(docs, items, settings, scratch).select("content").distinct()
        )
    return docs.join(
        broadcast_if_small(contaminated),
        content_digest(sanitize_text()) == contaminated["content"],
        "left_anti",
    )


def compute_item_signatures(
    items: DataFrame, settings: ContainmentSettings, scratch: ScratchSpace
) -> DataFrame:
    """Compute each item's shingles, partition, ``signature`` and the signature overlap ``needed`` for a candidate.

    Boilerplate shingles are added to a signature, rarest first, only if a match could be missing all the other shingles.
    """
    items = scratch.save(_partition_items(items, settings))
    keys = items.select("item", F.explode("hashes").alias("key"))
    boilerplate_keys = (
        keys.groupBy("key").count().filter(F.col("count") > settings.stock_items)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    item_boilerplate = (
        keys.join(prepare_for_skew_join(boilerplate_keys), "key")
        .groupBy("item")
        .agg(rarest_first.alias("stock"))
    )

    size = F.col("size")
    rare_hashes = F.col("own")
    boilerplate_hashes = F.coalesce("stock", F.array())
    max_missing = size - settings.required(size)
    sampled_hashes = F.slice(
        rare_hashes,
        1,
        settings.signature_length(F.col("upper_bound"), F.size(rare_hashes) / size),
    )
    fallback_hashes = F.slice(
        boilerplate_hashes,
        1,
        F.greatest(max_missing + 1 - F.size(rare_hashes), F.lit(0)).cast("int"),
    )
    return (
        items.join(item_boilerplate, "item", "left")
        .withColumn("own", F.sort_array(F.array_except("hashes", boilerplate_hashes)))
        .withColumn("signature", F.concat(sampled_hashes, fallback_hashes))
        .withColumn("needed", F.greatest(F.size("signature") - max_missing, F.lit(1)))
        .drop("hashes", "own", "stock")
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return matches keyed by the document's ``content`` digest, so that exact duplicates are verified only once."""
    texts = docs.select(
        content_digest(sanitize_text()).alias("content"), sanitize_text().alias("text")
    )
    if unsearchable_count := items.filter(
        sanitize_text().rlike(r"\S") & (F.size(_tokenize()) == 0)
    ).count():
        log.warning(
            "%d benchmark items have neither a letter nor a digit to search for.",
            unsearchable_count,
        )
    items = scratch.save(compute_item_signatures(items, settings, scratch))
    candidates = scratch.save(_find_candidates(texts, items, settings, scratch))
    candidate_digests = broadcast_if_small(
        scratch.save(candidates.select("content", "width").distinct())
    )
    candidate_texts = texts.join(candidate_digests, "content").dropDuplicates(
        ["content", "width"]
    )
    doc_shingles = candidate_texts.select(
        "content", F.explode(bind_once(_tokenize(), _shingles)).alias("shingle")
    )
    candidate_items = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    candidate_items = scratch.save(
        candidate_items.select(
            "item", "item_id", "size", F.explode("shingles").alias("shingle")
        )
    )
    if is_broadcastable(candidate_items):
        candidate_items = F.broadcast(candidate_items)
        doc_shingles = doc_shingles.join(candidate_items, "shingle", "left_semi")
    shared_count = F.col("count")
    return (
        candidates.join(candidate_items, "item")
        .join(doc_shingles, ["content", "shingle"], "left_semi")
        .groupBy("content", "item", "item_id", "size")
        .count()
        .filter(shared_count >= settings.required(F.col("size")))
        .select(
            "content",
            "item_id",
            shared_count.alias("shared_shingles"),
            F.col("size").cast("long").alias("item_shingles"),
            (shared_count / F.col("size")).alias("containment"),
        )
    )


def _partition_items(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Shingle the items and assign each a partition by shingle ``width`` and size rounded up to a power of four."""
    words = F.col("words")
    return (
        items.select("item_id", sanitize_text().alias("text"))
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            _tokenize().alias("words"),
        )
        .filter(F.size(words) > 0)
        .withColumn("width", F.least(F.size(words), F.lit(settings.shingle_words)))
        .withColumns(
            {"shingles": _shingles(words), "hashes": _shingles(words, F.xxhash64)}
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("upper_bound", F.pow(4, F.ceil(F.log2("size") / 2)).cast("long"))
        .drop("words")
    )


def _find_candidates(
    texts: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``content, item, width`` for pairs with sufficient signature overlap.

    If the index is too large to broadcast, a Bloom filter drops most non-matching values before the shuffle.
    """
    index = scratch.save(
        items.select("width", F.explode("signature").alias("key"), "item", "needed")
    )
    signatures = _compute_document_signatures(texts, items, settings)
    if is_broadcastable(index):
        index = F.broadcast(index)
    else:
        bloom_filter = build_bloom_filter(
            index, index.count(), _FILTER_ERROR_RATE, max_bytes=_FILTER_BYTES
        )
        signatures = signatures.filter(bloom_filter.might_contain(F.col("key")))
    return (
        signatures.join(index, ["width", "key"])
        .groupBy("content", "item", "width", "needed")
        .agg(F.size(F.collect_set("key")).alias("agreeing"))
        .filter("agreeing >= needed")
        .select("content", "item", "width")
    )


def _compute_document_signatures(
    texts: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return one row per document, shingle ``width`` and signature value (``key``)."""
    cutoff = F.max(F.array_max("signature"))
    min_shingles = settings.required(F.min("size"))
    # Safe to collect: there is at most one partition per power of four and per short width.
    partitions = sorted(
        items.groupBy(*_PARTITION_COLUMNS).agg(cutoff, min_shingles).collect()
    )
    widths = F.lit(sorted({partition.width for partition in partitions})).cast(
        "array<int>"
    )
    hashed = texts.select(
        "content", _tokenize().alias("words"), F.explode(widths).alias("width")
    )
    hashed = hashed.select(
        "content", "width", _shingles(F.col("words"), F.xxhash64).alias("hashes")
    )

    cutoffs = [
        F.when((F.col("width") == width) & (F.size("hashes") >= min_shingles), cutoff)
        for width, _, cutoff, min_shingles in partitions
    ]
    with_cutoff = hashed.withColumn(
        "cutoff", F.array_max(F.array(*cutoffs).cast("array<long>"))
    )
    keys = F.filter("hashes", lambda value: value <= F.col("cutoff"))
    return with_cutoff.select("content", "width", F.explode(keys).alias("key"))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _shingles(
    words: Column,
    name: Callable[[Column], Column] = partial(F.array_join, delimiter=" "),
) -> Column:
    """Return the distinct shingles of ``width`` words, each encoded by ``name`` (space-joined text by default)."""
    width = F.col("width")
    starts = sequence_from_one(F.size(words) - width + 1)
    return F.array_distinct(
        F.transform(starts, lambda start: name(F.slice(words, start, width)))
    )
