"""Deduplicate embeddings using cross-polytope LSH candidates verified by double-precision cosine similarity.

Candidate pairs are never shuffled. Each bucket is verified with a matrix product and emits one row per linked vector,
with its number of new links and a parent in the same component. A pair that collides in several buckets is counted
only in the first.

Large groups are processed in linear time where that is provably safe:

* exact duplicates are collapsed into one weighted vector;
* vectors within half the threshold angle of a common centroid form a *clique*. They are all linked by the triangle
  inequality, so they are only compared with vectors outside the clique.

Any bucket that is still oversized is split into blocks, and a task processes two blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from tickgrove.llm.batches import to_list_array
from tickgrove.llm.components import connected_components
from tickgrove.llm.cross_polytope import HashFamily, probes_collide
from tickgrove.llm.scratch import ScratchSpace, broadcast_if_small, scratch_space
from tickgrove.llm.vectors import (
    pairwise_cosine_similarity,
    is_valid_vector,
    iter_matrices_by_dimension,
)
from tickgrove.operators.keyed import prepare_for_skew_join

# A clique's block ids start at its clique id times this stride. Vectors outside any clique have clique id 0.
_CLIQUE_STRIDE = 2**40

# Prevents floating-point error from admitting a vector that lies just outside a clique.
_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSearchSettings:
    """Settings for the cosine similarity search.

    Pairs at ``threshold`` are found with probability ``recall`` regardless of input size, and more similar pairs with
    higher probability. The other settings tune performance. Buckets are sized for about ``bucket_rows`` vectors, each
    vector checks ``probes`` buckets per hash table, and a task multiplies blocks of about ``block_rows``. Clique
    centroids are fitted on at most ``sample_rows`` vectors from buckets larger than one block; every vector is then
    tested against them.
    """

    threshold: float = 0.9
    recall: float = 0.99
    probes: int = 2
    bucket_rows: int = 512
    block_rows: int = 2048
    sample_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def embedding_groups(
    embeddings: DataFrame, settings: CosineSearchSettings = CosineSearchSettings()
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    ``n_links`` counts the other rows that are directly linked, ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the row with that id. The threshold is inclusive. Vectors that are null, empty, zero
    or have a null or non-finite element are never linked, nor are vectors of different dimensions. Repeated rows count
    as exact duplicates, null ids are ignored when choosing the smallest, and an empty input gives an empty result.
    """
    is_valid = is_valid_vector(F.col("embedding"))
    rows = embeddings.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("vector")
    )
    distinct_vectors = (
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"key": _vector_join_key(), "node": F.monotonically_increasing_id()}
        )
    )
    with scratch_space(embeddings.sparkSession) as scratch:
        num_buckets = embeddings.count() / settings.bucket_rows
        family = HashFamily.sized(
            num_buckets,
            settings.probes,
            settings.threshold,
            settings.recall,
            settings.seed,
        )
        index = _materialize_index(distinct_vectors, family, settings, scratch)
        oversized_buckets = broadcast_if_small(
            scratch.save(_find_oversized_buckets(index, family, settings.block_rows))
        )
        # Process one hash table at a time, so that only one shuffle of the vectors is ever on disk.
        table_links = [
            scratch.save(
                _verify_candidates(index, oversized_buckets, family, table, settings)
            )
            for table in range(family.tables)
        ]
        links = reduce(DataFrame.unionByName, table_links, _clique_links(index))
        roots = connected_components(links.select("node", "parent"), scratch)

        linked = index.select("key", "node", "first_id", "copies").join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        linked = linked.filter("links > 0 OR copies > 1").join(roots, "node", "left")
        linked = linked.selectExpr(
            "key",
            "first_id",
            "coalesce(parent, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        labeled = linked.join(
            prepare_for_skew_join(
                linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
            ),
            "root",
        )
        groups = rows.select("vec_id", _vector_join_key().alias("key")).join(
            labeled, "key", "left"
        )
        groups = groups.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return scratch.result(
            groups.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def remove_near_duplicates(
    embeddings: DataFrame, settings: CosineSearchSettings = CosineSearchSettings()
) -> DataFrame:
    """Return the rows whose id is kept by `embedding_groups`, with all columns. Rows with a null id are retained."""
    keep_flags = (
        embedding_groups(embeddings, settings)
        .groupBy("vec_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return embeddings.join(keep_flags.filter("NOT kept"), "vec_id", "left_anti").select(
        embeddings["*"]
    )


def _vector_join_key() -> Column:
    """Return a 128-bit hash of the vector, used as a join key to avoid shuffling the vector again."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )


def _materialize_index(
    distinct_vectors: DataFrame,
    family: HashFamily,
    settings: CosineSearchSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Materialize the distinct vectors with their ``buckets`` and ``clique``."""
    hashed = scratch.save(_with_buckets(distinct_vectors, family))
    if centroids := _find_clique_centroids(hashed, settings, scratch):
        return scratch.save(_with_cliques(hashed, centroids, settings))
    return hashed.withColumn("clique", F.lit(0).cast("long"))


def _find_clique_centroids(
    hashed: DataFrame, settings: CosineSearchSettings, scratch: ScratchSpace
) -> list[np.ndarray]:
    """Return the mean direction of each cluster estimated from a sample to be larger than one block.

    Only the oversized buckets of the first hash table are sampled. A cluster of a million vectors would barely appear
    in a uniform sample of billions of rows.
    """
    bucketed = hashed.select("vector", F.col("buckets")[0].alias("home"))
    oversized_buckets = scratch.save(
        bucketed.groupBy("home").count().filter(F.col("count") > settings.block_rows)
    )
    if not (population_size := oversized_buckets.agg(F.sum("count")).first()[0]):
        return []
    members = bucketed.join(
        broadcast_if_small(oversized_buckets), "home", "left_semi"
    ).select("vector")
    sample = members.orderBy(F.xxhash64("vector")).limit(settings.sample_rows).toArrow()
    size_threshold = max(2, settings.block_rows * len(sample) / population_size)
    centroids = []
    for _, vectors in iter_matrices_by_dimension(sample):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= settings.threshold
        while (
            cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() > size_threshold:
            centroids.append(unit_vectors[cluster].mean(axis=0))
            adjacency[cluster], adjacency[:, cluster] = False, False
    return centroids


def _with_buckets(distinct_vectors: DataFrame, family: HashFamily) -> DataFrame:
    """Add ``buckets``, the concatenated probe buckets of all hash tables."""

    def compute_buckets(vectors: np.ndarray) -> pa.Array:
        return to_list_array(
            family.buckets(vectors).ravel(),
            [family.tables * family.probes] * len(vectors),
        )

    return _with_computed_column(
        distinct_vectors, "buckets", ArrayType(LongType()), compute_buckets
    )


def _with_cliques(
    hashed: DataFrame, centroids: list[np.ndarray], settings: CosineSearchSettings
) -> DataFrame:
    """Add ``clique``, the 1-based index of the first centroid within half the threshold angle, or 0 if none is."""
    min_similarity = math.sqrt((1 + settings.threshold) / 2) + _MARGIN

    def assign_cliques(vectors: np.ndarray) -> np.ndarray:
        centroid_indices = np.flatnonzero(
            [len(centroid) == vectors.shape[1] for centroid in centroids]
        )
        if not len(centroid_indices):
            return np.zeros(len(vectors), np.int64)
        in_clique = (
            pairwise_cosine_similarity(
                vectors, np.stack([centroids[i] for i in centroid_indices])
            )
            >= min_similarity
        )
        return np.where(
            in_clique.any(axis=1), centroid_indices[in_clique.argmax(axis=1)] + 1, 0
        )

    return _with_computed_column(hashed, "clique", LongType(), assign_cliques)


def _with_computed_column(
    rows: DataFrame,
    name: str,
    kind: DataType,
    compute: Callable[[np.ndarray], np.ndarray | pa.Array],
) -> DataFrame:
    """Add a column by applying ``compute`` to matrices of vectors with the same dimension."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same_dim_rows, vectors in iter_matrices_by_dimension(pa.table(batch)):
                yield from same_dim_rows.append_column(
                    name, [compute(vectors)]
                ).to_batches()

    return rows.mapInArrow(
        process_batches, StructType(list(rows.schema)).add(name, kind)
    )


def _clique_links(index: DataFrame) -> DataFrame:
    """Return ``node, links, parent`` for the links within cliques."""
    members = index.filter("clique > 0")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("weight"), F.min("node").alias("parent")
    )
    return members.join(prepare_for_skew_join(cliques), "clique").selectExpr(
        "node", "weight - copies AS links", "parent"
    )


def _find_oversized_buckets(
    index: DataFrame, family: HashFamily, block_rows: int
) -> DataFrame:
    """Return every pair of cliques, with their block counts, in each bucket larger than one block."""
    probe_rows = index.select(
        "clique", F.posexplode("buckets").alias("place", "bucket")
    )
    clique_counts = probe_rows.groupBy(
        F.expr(f"place div {family.probes}").alias("table"), "bucket", "clique"
    ).count()
    clique_blocks = F.struct(
        "clique", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    # The collected list stays small: it has at most one entry per clique, and the sample size bounds the clique count.
    buckets = clique_counts.groupBy("table", "bucket").agg(
        F.collect_list(clique_blocks).alias("parts"), F.sum("count").alias("visits")
    )
    return (
        buckets.filter(F.col("visits") > block_rows)
        .select("table", "bucket", "parts", F.inline("parts"))
        .select("*", F.inline("parts").alias("other_clique", "other_blocks"))
        .drop("parts")
    )


def _tiles(
    index: DataFrame, crowded: DataFrame, family: HashFamily, table: int
) -> DataFrame:
    """Return one row per vector, probed bucket in this hash table, and block pair in which the vector is compared."""
    offset = table * family.probes
    probe_rows = index.selectExpr(
        "node",
        "copies",
        "clique",
        "vector",
        f"slice(buckets, 1, {offset + family.probes}) AS buckets",
        f"explode(slice(buckets, {offset + 1}, {family.probes})) AS bucket",
    )
    block_expr = f"clique * {_CLIQUE_STRIDE} + pmod(xxhash64(node), blocks)"
    other_blocks_expr = f"sequence(other_clique * {_CLIQUE_STRIDE}, other_clique * {_CLIQUE_STRIDE} + other_blocks - 1)"
    return (
        probe_rows.join(
            crowded.filter(F.col("table") == table), ["bucket", "clique"], "left"
        )
        .filter("clique = 0 OR NOT clique <=> other_clique")
        .selectExpr(
            *probe_rows.columns,
            f"coalesce({block_expr}, 0) AS block",
            f"explode(coalesce({other_blocks_expr}, array(0L))) AS other",
        )
        .selectExpr(
            *probe_rows.columns,
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _verify_candidates(
    index: DataFrame,
    crowded: DataFrame,
    family: HashFamily,
    table: int,
    settings: CosineSearchSettings,
) -> DataFrame:
    """Return ``node, links, parent`` for the links found by this hash table and no earlier one."""

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        bucket, low_block, high_block, _ = (part.as_py() for part in key)
        ((tile, vectors),) = iter_matrices_by_dimension(tile.sort_by("node"))
        node, copies, clique, block = (
            tile[name].to_numpy() for name in ("node", "copies", "clique", "block")
        )
        probes = (
            pc.list_flatten(tile["buckets"])
            .to_numpy()
            .reshape(len(tile), table + 1, family.probes)
        )

        primary_rows = np.flatnonzero(probes[:, table, 0] == bucket)
        left, right = np.nonzero(
            pairwise_cosine_similarity(vectors[primary_rows], vectors)
            >= settings.threshold
        )
        left = primary_rows[left]
        mask = (block[left] != block[right]) | (low_block == high_block)
        mask &= (clique[left] != clique[right]) | (clique[left] == 0)
        # Vectors that probe each other's bucket collide twice; count the pair in the smaller node's primary bucket.
        mask &= (left < right) | (probes[right, table, :1] != probes[left, table]).all(
            axis=1
        )
        for earlier_table in range(table):
            left, right = left[mask], right[mask]
            mask = ~probes_collide(
                probes[left, earlier_table], probes[right, earlier_table]
            )
        src = np.append(left[mask], right[mask])
        dst = np.append(right[mask], left[mask])

        links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        parent = node[_label_components(len(tile), src, dst)]
        return pa.table({"node": node, "links": links, "parent": parent}).filter(
            links > 0
        )

    tiles = _tiles(index, crowded, family, table).withColumn("length", F.size("vector"))
    return tiles.groupBy("bucket", "low_block", "high_block", "length").applyInArrow(
        verify_tile, "node long, links long, parent long"
    )


def _label_components(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each of ``size`` rows with the smallest index in its component. Edges must be given in both directions."""
    labels = np.arange(size)
    while (labels[one] != labels[other]).any():
        np.minimum.at(labels, labels[one], labels[other])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
