"""Exact n-gram Jaccard self-join, computed as a blocked sparse product of the document-by-n-gram incidence matrix.

The matrix ``A`` has one row per distinct n-gram set, so ``A @ A.T`` holds all pairwise overlaps. Bounds derived from
the set sizes determine which parts of that product can reach the threshold ``t``, and only those are computed:

1. Prune rows in which more than ``1 - t`` of the columns are unique to that row.
2. Apply prefix and positional filtering (Xiao et al., 2008). With columns ordered by ascending frequency, two matching
   rows share a column within the first ``1 - t`` of their columns, and the number of columns remaining after the first
   shared one bounds the size of the other row.
3. Group rows that share a prefix column into blocks of bounded size, and multiply the diagonal tiles.
4. Filter cross-block candidates by parity sketch (see `build_parity_sketches`), one *panel* of several blocks at a
   time. Texts generated from one template share every column with many others, and only this bound separates them.
5. Multiply the off-diagonal tiles for the remaining candidates. When only connected components are needed, rows
   already connected in step 3 are not compared again, so a large cluster of near-duplicates takes linear time.

N-grams are identified by 64-bit hashes and n-gram sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.llm.batches import to_list_array, slice_text_batches
from tickgrove.llm.components import connected_components
from tickgrove.llm.incidence import (
    label_components,
    count_overlaps,
    reaches_threshold,
    shingle_sets,
)
from tickgrove.llm.parity_sketches import iter_candidate_pairs, build_parity_sketches
from tickgrove.llm.scratch import ScratchSpace, broadcast_if_small, scratch_space
from tickgrove.llm.text import sanitize_text
from tickgrove.operators.keyed import prepare_for_skew_join

_SLICE_BYTES = 2**22

# Step 1 samples ``1 - t`` of the columns plus this margin. Missing a unique column is safe: it only weakens pruning.
_SCREEN_MARGIN = 0.2


@dataclass(frozen=True)
class SimilaritySettings:
    """Join settings. Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null or blank text has no shingles and never matches, even other blank text. A block holds about
    ``block_rows`` rows or ``block_entries`` entries, whichever limit is reached first, and a panel holds
    ``panel_blocks`` blocks. These three settings do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_rows: int = 512
    block_entries: int = 2**19
    panel_blocks: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def similarity_components(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if all of
    those ids are null. Long texts are not truncated, and empty input returns no rows.
    """
    with scratch_space(docs.sparkSession) as scratch:
        components = _BlockMatrixProduct(docs, settings, scratch).components()
        component_id = F.col("first.doc_id").alias("component_id")
        return scratch.result(
            components.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id,
                "component_size",
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs between equivalence classes of documents with identical shingle sets.

    Each class is identified by its smallest id. Returns the class members (``doc_id, class_id``) and the pairs
    (``class_id, other_class_id, overlap, jaccard``), each listed once. A cluster of near-duplicates produces a
    quadratic number of pairs; `similarity_components` avoids enumerating them.
    """
    with scratch_space(docs.sparkSession) as scratch:
        return _BlockMatrixProduct(docs, settings, scratch).pairs()


def remove_near_duplicate_docs(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id (nulls last) in each connected component.

    All columns are preserved. Rows with the same id and text are reduced to one. Rows without words are always kept.
    """
    with scratch_space(docs.sparkSession) as scratch:
        clustered_df = (
            _BlockMatrixProduct(docs, settings, scratch)
            .components()
            .filter("component_size > 1")
        )
        is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("text_key") == F.col("first.text_key")
        )
        key_counts = clustered_df.groupBy(
            "doc_id", "text_key", is_first.alias("is_first")
        ).count()
        duplicate_keys = scratch.result(
            key_counts.filter("NOT is_first OR count > 1").drop("count")
        )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select(F.col("doc_id").alias("id"), "text_key"))
        return docs.join(
            keys,
            docs["doc_id"].eqNullSafe(keys["id"]) & (_text_hash() == keys["text_key"]),
            how,
        )

    deduped_df = join_on_keys(duplicate_keys, "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    return (
        deduped_df
        if repeated_first_keys.isEmpty()
        else deduped_df.union(
            join_on_keys(repeated_first_keys, "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    )


class _BlockMatrixProduct:
    """Materializes the incidence matrix, prefix index and block assignments, then selects and multiplies tiles."""

    def __init__(
        self, docs: DataFrame, settings: SimilaritySettings, scratch: ScratchSpace
    ) -> None:
        self._similarity = settings
        self._scratch = scratch
        texts = docs.select(
            F.col("doc_id").cast("long"),
            _text_hash().alias("text_key"),
            sanitize_text().alias("text"),
        )
        sample_fraction = 1 - settings.threshold + _SCREEN_MARGIN
        self._sets = scratch.save(
            _build_incidence_rows(texts, settings.shingle_words, sample_fraction)
        )
        candidate_texts = texts.join(
            self._lookup(self._linkable_texts()), "text_key", "left_semi"
        )
        matrix = _build_incidence_rows(
            candidate_texts, settings.shingle_words, 1
        ).dropDuplicates(["digest"])
        self._matrix = scratch.save(
            matrix.drop("doc_id", "text_key").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        self._prefixes = scratch.save(self._prefix_entries())
        self._blocks = scratch.save(self._row_blocks())

    def components(self) -> DataFrame:
        """Return each document's ``doc_id, text_key, size``, representative (``first``) and ``component_size``."""
        diagonal_parents = connected_components(
            self._multiply(self._diagonal_tiles(), spanning=True), self._scratch
        )
        labeled_blocks = self._scratch.save(
            self._with_component(self._blocks, diagonal_parents)
        )
        outlier_blocks = self._scratch.save(self._stray_blocks(labeled_blocks))
        blocks = (
            labeled_blocks.join(outlier_blocks, "row", "left_anti")
            .select(*outlier_blocks.columns)
            .union(outlier_blocks)
        )
        remaining_edges = self._multiply(
            self._other_tiles(blocks).union(outlier_blocks.select("block", "row")),
            spanning=True,
        )
        parents = connected_components(
            diagonal_parents.union(remaining_edges), self._scratch
        )
        components = self._scratch.save(
            self._with_component(self._matrix, parents).select("digest", "component")
        )

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"
        )
        group_key = F.coalesce(
            F.col("component").cast("string").cast("binary"), "digest"
        ).alias("group")
        rows = self._sets.join(broadcast_if_small(components), "digest", "left").select(
            "doc_id", "text_key", "size", group_key
        )
        groups = (
            rows.filter("size > 0")
            .groupBy("group")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("component_size"))
        )
        joined = rows.join(prepare_for_skew_join(groups), "group", "left")
        return joined.withColumns(
            {
                "first": F.coalesce("first", sort_key),
                "component_size": F.coalesce("component_size", F.lit(1)),
            }
        )

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        classes = self._scratch.save(
            self._sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"))
        )
        members = self._sets.join(classes, "digest", "left").select(
            "doc_id", F.coalesce("id", "doc_id").alias("class_id")
        )
        tiles = self._blocks.select(F.col("block").alias("tile"), "row")
        tiles = tiles.unionByName(
            self._other_tiles(self._blocks.withColumn("component", F.col("block")))
        )
        row_classes = self._matrix.join(classes, "digest").select("row", "id", "size")
        edges = (
            self._multiply(tiles, spanning=False).distinct().join(row_classes, "row")
        )
        edges = edges.join(
            row_classes.toDF("other", "other_id", "other_size"), "other"
        ).select(
            F.least("id", "other_id").alias("class_id"),
            F.array_sort(F.array("id", "other_id"))[1].alias("other_class_id"),
            "overlap",
            (
                F.col("overlap")
                / (F.col("size") + F.col("other_size") - F.col("overlap"))
            ).alias("jaccard"),
        )
        return self._scratch.result(members), self._scratch.result(edges)

    def _linkable_texts(self) -> DataFrame:
        """Return one ``text_key`` per shingle set, pruning sets with too many unique columns to reach the threshold."""
        owner = F.xxhash64("digest").alias("owner")
        entries = self._sets.select(owner, F.explode("columns").alias("column"))
        owners = entries.groupBy("column").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        )
        unique_counts = owners.filter("owner = last").groupBy("owner").count()
        sets = (
            self._sets.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("text_key").alias("text_key"))
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        return (
            sets.select("*", owner)
            .join(unique_counts, "owner", "left")
            .filter(self._is_enough(max_overlap))
            .select("text_key")
        )

    def _prefix_entries(self) -> DataFrame:
        """Return each row's prefix entries; ``reach`` is the maximum size of a match first found at that entry."""
        entries = self._matrix.select(
            "row", "size", F.explode("columns").alias("column")
        )
        shared_columns = entries.groupBy("column").count().filter("count > 1")
        suffix_length = (
            F.row_number()
            .over(Window.partitionBy("row").orderBy(F.desc("count"), "column"))
            .cast("long")
        )
        numerator, denominator = self._similarity.fraction.as_integer_ratio()
        prefixes = (
            entries.join(prepare_for_skew_join(shared_columns), "column")
            .withColumn("rest", suffix_length)
            .filter(self._is_enough(F.col("rest")))
        )
        return prefixes.select(
            "column",
            "row",
            "size",
            F.expr(f"rest * {numerator + denominator} div {numerator} - size").alias(
                "reach"
            ),
            (F.col("size") - F.max("rest").over(Window.partitionBy("row"))).alias(
                "own"
            ),
        )

    def _row_blocks(self) -> DataFrame:
        """Assign each row an ``anchor`` and a ``block``.

        The anchor is the row with the fewest unique columns among those sharing a prefix column with it. Rows with the
        same anchor are likely to match. If they span several ``blocks``, they are also hashed with a second salt to a
        ``cross_block``.
        """
        anchors = self._prefixes.groupBy("column").agg(
            F.min(F.struct("own", "row")).alias("anchor")
        )
        anchor_candidates = self._prefixes.join(self._lookup(anchors), "column")
        rows = self._scratch.save(
            anchor_candidates.groupBy("row", "size").agg(
                F.min("anchor")["row"].alias("anchor")
            )
        )
        cross_salt = F.when(F.col("blocks") > 1, "second").otherwise("first")
        return self._with_block_count(rows).withColumns(
            {**self._places("first"), "cross_block": _block_id(cross_salt)}
        )

    def _stray_blocks(self, labeled_blocks: DataFrame) -> DataFrame:
        """Assign new blocks to outliers: rows of multi-block anchor groups that are not in a large ``component``.

        Otherwise a few outliers in each block would force every block to be multiplied with every other.
        """
        multi_block_rows = labeled_blocks.filter("blocks > 1")
        large_components = (
            multi_block_rows.groupBy("component")
            .agg(F.sum(self._load()).alias("load"))
            .filter("load > 0.5")
        )
        outliers = self._with_block_count(
            multi_block_rows.drop("blocks").join(
                prepare_for_skew_join(large_components), "component", "left_anti"
            )
        )
        return outliers.withColumns(self._places("strays")).select(
            "row", "block", "panel", "component"
        )

    def _places(self, salt: str) -> dict[str, Column]:
        return {
            "block": _block_id(F.lit(salt)),
            "panel": _block_id(F.lit(salt), self._similarity.panel_blocks),
        }

    def _with_block_count(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            prepare_for_skew_join(
                rows.groupBy("anchor").agg(F.ceil(F.sum(self._load())).alias("blocks"))
            ),
            "anchor",
        )

    def _load(self) -> Column:
        """Return the fraction of a block's capacity that a row uses."""
        return F.greatest(
            F.col("size") / self._similarity.block_entries,
            F.lit(1 / self._similarity.block_rows),
        )

    def _diagonal_tiles(self) -> DataFrame:
        """Return one tile per ``block`` and ``cross_block``, containing its rows and their anchor."""
        tiles = self._blocks.select(
            "row", "anchor", F.explode(F.array("block", "cross_block")).alias("tile")
        )
        return tiles.select(
            "tile", F.explode(F.array("row", "anchor")).alias("row")
        ).distinct()

    def _other_tiles(self, blocks: DataFrame) -> DataFrame:
        """Return the off-diagonal tiles, one per pair of blocks.

        A tile holds the rows whose sketch is close to that of a row in the other block and a different ``component``.
        Each block pair belongs to exactly one panel pair, so a single group produces the whole tile.
        """
        threshold = self._similarity.fraction

        def build_sketches(columns: pa.Array) -> pa.Array:
            return build_parity_sketches(columns, threshold)

        def filter_candidates(key: tuple, candidates: pa.Table) -> pa.Table:
            return _find_candidate_blocks(
                candidates, *(panel.as_py() for panel in key), threshold
            )

        assignments = self._lookup(blocks.select("row", "block", "panel", "component"))
        panel_candidates = self._scratch.save(self._screens(assignments))
        candidate_rows = self._matrix.join(
            self._lookup(panel_candidates.select("row").distinct()), "row"
        ).join(assignments, "row")
        sketches = candidate_rows.withColumn(
            "sketch", F.arrow_udf(build_sketches, "array<long>")("columns")
        )
        panel_sketches = panel_candidates.join(
            sketches.drop("digest", "columns").hint("merge"), "row"
        )
        block_candidates = panel_sketches.groupBy(
            "low_panel", "high_panel"
        ).applyInArrow(filter_candidates, "row long, block long, other long")
        return block_candidates.selectExpr(
            "xxhash64(least(block, other), greatest(block, other)) AS tile", "row"
        )

    def _screens(self, assignments: DataFrame) -> DataFrame:
        """Return the candidate rows for each pair of panels, including a panel paired with itself.

        Candidates share a prefix column and have compatible sizes; they are skipped if all are in the same block or
        component. Each column is aggregated per panel before the self-join, and its largest component is never joined
        with itself.
        """
        entries = self._prefixes.join(assignments, "row")
        largest_components = (
            entries.groupBy("column", "component")
            .count()
            .groupBy("column")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("largest"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        summaries = self._scratch.save(
            entries.join(self._lookup(largest_components.drop("components")), "column")
            .groupBy(
                "column",
                "panel",
                (F.col("component") == F.col("largest")).alias("in_largest"),
            )
            .agg(
                F.collect_list("row").alias("rows"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                *(
                    F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
                    for name in ("block", "component")
                ),
            )
        )
        join_condition = F.expr(
            "a.column = b.column AND (b.in_largest OR a.panel <= b.panel) AND a.size <= b.reach AND b.size <= a.reach"
            " AND (a.block = b.block OR a.component = b.component) IS NOT TRUE"
        )
        candidate_pairs = (
            summaries.filter("NOT in_largest")
            .alias("a")
            .join(summaries.alias("b"), join_condition)
        )
        return candidate_pairs.selectExpr(
            "least(a.panel, b.panel) AS low_panel",
            "greatest(a.panel, b.panel) AS high_panel",
            "explode(concat(a.rows, b.rows)) AS row",
        ).distinct()

    def _lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a join input and broadcast it if small, to avoid shuffling the other side's hot keys."""
        return broadcast_if_small(self._scratch.save(df))

    def _multiply(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return each tile's edges as ``row, other, overlap``, or a spanning forest ``row, other`` if ``spanning``."""
        threshold = self._similarity.fraction

        def multiply_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("row")
            rows = tile["row"].to_numpy()
            sizes = tile["size"].to_numpy()
            overlaps = count_overlaps(
                pc.list_flatten(tile["columns"]).to_numpy(), sizes
            )
            adjacency = reaches_threshold(overlaps, sizes, threshold)
            if spanning:
                roots = rows[label_components(adjacency)]
                return pa.table(
                    {"row": rows[roots != rows], "other": roots[roots != rows]}
                )
            left, right = np.nonzero(adjacency)
            return pa.table(
                {
                    "row": rows[left],
                    "other": rows[right],
                    "overlap": overlaps[left, right],
                }
            )

        schema = (
            "row long, other long" if spanning else "row long, other long, overlap long"
        )
        tile_rows = self._matrix.drop("digest").join(self._lookup(tiles), "row")
        return tile_rows.groupBy("tile").applyInArrow(multiply_tile, schema)

    def _is_enough(self, overlap: Column) -> Column:
        numerator, denominator = self._similarity.fraction.as_integer_ratio()
        return overlap * denominator >= F.col("size") * numerator

    @staticmethod
    def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
        joined = rows.join(
            broadcast_if_small(parents.withColumnRenamed("node", "row")), "row", "left"
        )
        return joined.withColumn("component", F.coalesce("parent", "row"))


def _build_incidence_rows(
    texts: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Return the ``digest`` and ``size`` of each text's full shingle set, and its ``columns`` sampled by hash range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], shingle_words))
            sampled_sets = [
                columns[: columns.searchsorted(max_hash, "right")] for columns in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "digest": [
                        xxhash.xxh3_128_digest(columns.tobytes()) for columns in sets
                    ],
                    "size": [len(columns) for columns in sets],
                    "columns": to_list_array(
                        np.concatenate(sampled_sets).view(np.int64),
                        list(map(len, sampled_sets)),
                    ),
                }
            )

    return texts.mapInArrow(
        build_rows,
        "doc_id long, text_key long, digest binary, size long, columns array<long>",
    )


def _find_candidate_blocks(
    candidates: pa.Table, low_panel: int, high_panel: int, threshold: Fraction
) -> pa.Table:
    """Return ``row, block, other`` for each other block in the panel pair where a row may have a new match."""
    candidates = candidates.sort_by("size")
    rows, sizes, panel, component = (
        candidates[name].to_numpy() for name in ("row", "size", "panel", "component")
    )
    block_ids, block_index = np.unique(
        candidates["block"].to_numpy(), return_inverse=True
    )
    sketches = candidates["sketch"].combine_chunks()
    has_candidate = np.zeros((len(rows), len(block_ids)), bool)
    for panel_pair in {(low_panel, high_panel), (high_panel, low_panel)}:
        for left, right in iter_candidate_pairs(
            sketches,
            sizes,
            *(np.flatnonzero(panel == panel_id) for panel_id in panel_pair),
            threshold,
        ):
            is_new = (component[left] != component[right]) & (
                block_index[left] != block_index[right]
            )
            left, right = left[is_new], right[is_new]
            has_candidate[left, block_index[right]] = has_candidate[
                right, block_index[left]
            ] = True
    row_index, other_block_index = np.nonzero(has_candidate)
    return pa.table(
        {
            "row": rows[row_index],
            "block": block_ids[block_index[row_index]],
            "other": block_ids[other_block_index],
        }
    )


def _block_id(salt: Column, group_size: int = 1) -> Column:
    """Return a row's block id for the given salt, or the id shared by ``group_size`` adjacent blocks."""
    return F.xxhash64(
        "anchor", salt, F.floor(F.pmod(F.xxhash64("row", salt), "blocks") / group_size)
    )


def _text_hash() -> Column:
    return F.xxhash64(sanitize_text())
