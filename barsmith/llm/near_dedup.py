"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The shortest document in each LSH bucket is its *pivot*. Buckets with the same pivot are merged
   into a *cell*, so every candidate pair shares a cell and few texts are shuffled more than once.
3. A *tile* is a bounded batch of texts that one task verifies exactly, producing a spanning forest.
   A small cell is a single tile. An oversized cell is split into tiles that each include its pivot,
   which connects a cluster of near duplicates in linear time.
4. An oversized cell may still have undetected edges between components. Documents that share too
   few shingles with other components provably have none and are pruned. The rest are compared tile
   by tile, except for pairs within the cell's largest component.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from barsmith.llm.components import connected_components
from barsmith.llm.frames import map_chunks, pack_rows, unpack_rows
from barsmith.llm.minhash import MinHash
from barsmith.operators.skew import (
    reduce_output_partitions,
    materialize_join_side,
    lookup_join,
    top_per_group,
)
from barsmith.session import materialize, materialize_with_count, shuffles_released

TILE_SHINGLES = 50_000
# Fixed overhead per document, in shingles, so the number of documents in a tile is bounded too.
DOCUMENT_WEIGHT = 100
# Maximum oversized cells per document in the first verification pass; step 4 covers the rest.
MAX_CELLS_PER_DOCUMENT = 4
SKETCH_CHUNK_BYTES = 2**20

_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest string, buckets array<bigint>"
)


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A to Z lower-cased. Texts are never truncated; a text
    with fewer words than the shingle size forms a single shingle. ``component_id`` is the smallest
    id in the connected component of near duplicates, and that document is kept. ``tile_shingles``
    controls task size and never affects the result.

    A text that is null or has no words has an empty shingle set and matches nothing. A row with a
    null id also matches nothing, and is kept. Rows with the same id are treated as one vertex and
    get the same ``component_id`` and ``kept`` values. Other columns are ignored.
    """
    with shuffles_released(docs.sparkSession):
        sketches, components = _NearDuplicateSearch(docs, minhash, tile_shingles).run()
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, preserving all input columns."""
    with shuffles_released(docs.sparkSession):
        _, components = _NearDuplicateSearch(docs, minhash, TILE_SHINGLES).run()
    duplicate_ids = materialize_join_side(components.select("doc_id"))
    return unpack_rows(
        pack_rows(docs, "doc_id").join(duplicate_ids.hinted, "doc_id", "left_anti")
    )


class _NearDuplicateSearch:
    """A single near-duplicate search. *Members* are rows of ``cell``, ``doc_id``, ``n_shingles``."""

    def __init__(self, docs: DataFrame, minhash: MinHash, tile_shingles: int):
        self.texts = docs.select(col("doc_id").cast("long"), "text")
        self.minhash = minhash
        self.weight = (col("n_shingles") + DOCUMENT_WEIGHT) / tile_shingles

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the sketch of every row and the component id of every duplicate to drop."""
        sketch = self.minhash.sketch
        sketches = materialize(
            map_chunks(
                self.texts,
                lambda chunk: [chunk["doc_id"], *sketch(chunk["text"])],
                _SKETCHES_SCHEMA,
                SKETCH_CHUNK_BYTES,
            )
        )
        unique_sketches, exact_match_edges = _deduplicate_sketches(sketches)
        members = materialize(reduce_output_partitions(_cell_members(unique_sketches)))
        cell_sizes = members.groupBy("cell").agg(
            ceil(F.sum(self.weight)).alias("n_tiles")
        )
        oversized_cells = materialize_join_side(cell_sizes.where(col("n_tiles") > 1))
        oversized_cell_members = lookup_join(
            members, oversized_cells, ["cell"], "inner"
        )
        small_cell_members = lookup_join(
            members, oversized_cells, ["cell"], "left_anti"
        )

        tile_assignments = small_cell_members.select(
            "doc_id", xxhash64("cell").alias("tile")
        )
        edges = self._verified(
            tile_assignments.unionByName(
                _assign_tiles_with_pivots(oversized_cell_members)
            )
        )
        components = connected_components(exact_match_edges.union(edges))
        if oversized_cells.n_rows:
            candidates, n_candidates = materialize_with_count(
                self._rivals(oversized_cell_members, components)
            )
            if n_candidates:
                edges = self._verified(self._seats_across_components(candidates))
                components = connected_components(components.union(edges))
        return sketches, components

    def _verified(self, tile_assignments: DataFrame) -> DataFrame:
        """Return edges spanning each tile's verified clusters, given ``doc_id``, ``tile`` rows."""
        cluster_texts = self.minhash.classes

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            doc_ids = tile["doc_id"].to_numpy()
            root_ids = doc_ids[cluster_texts(tile["text"].combine_chunks())]
            return pa.table({"doc_id": doc_ids, "first": root_ids}).filter(
                doc_ids != root_ids
            )

        tiled_texts = self.texts.join(
            materialize_join_side(tile_assignments).hinted, "doc_id"
        )
        return tiled_texts.groupBy("tile").applyInArrow(
            verify_tile, "doc_id bigint, first bigint"
        )

    def _rivals(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members that could still match a document in another component of their cell.

        Pruning uses an upper bound on Jaccard similarity across components: the intersection has at
        most ``n_shared`` shingles, and the union also includes the other document's unshared ones.
        """
        doc_components = (
            members.select("doc_id")
            .distinct()
            .join(components, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )
        threshold = self.minhash.threshold_percent
        members_with_counts = members.join(
            self._shared_shingles(doc_components), "doc_id"
        )
        has_min_overlap = 100 * col("n_shared") >= threshold * col("n_shingles")
        candidates = materialize(
            reduce_output_partitions(members_with_counts.where(has_min_overlap))
        )
        multi_component_cells = (
            candidates.groupBy("cell")
            .agg(
                F.min(col("n_shingles") - col("n_shared")).alias("least_unshared"),
                (F.min("component_id") < F.max("component_id")).alias("is_contested"),
            )
            .where("is_contested")
        )
        return lookup_join(candidates, multi_component_cells, ["cell"], "inner").where(
            100 * col("n_shared")
            >= threshold * (col("n_shingles") + col("least_unshared"))
        )

    def _shared_shingles(self, doc_components: DataFrame) -> DataFrame:
        """Count each document's shingles that also occur in another of the given components."""
        shingle_sets = self.minhash.shingle_sets

        def extract_shingles(chunk: pa.RecordBatch) -> Sequence:
            hashes = [
                shingles.view(np.int64) for shingles in shingle_sets(chunk["text"])
            ]
            return [chunk["doc_id"], chunk["component_id"], hashes]

        doc_shingles = map_chunks(
            self.texts.join(materialize_join_side(doc_components).hinted, "doc_id"),
            extract_shingles,
            "doc_id bigint, component_id bigint, shingle array<bigint>",
            SKETCH_CHUNK_BYTES,
        )
        shingles = materialize(doc_shingles).withColumn("shingle", explode("shingle"))
        is_shared = (F.min("component_id") < F.max("component_id")).alias("is_shared")
        shared_shingles = (
            shingles.groupBy("shingle")
            .agg(is_shared)
            .where("is_shared")
            .select("shingle")
        )
        return (
            lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
            .groupBy("doc_id", "component_id")
            .agg(count("*").alias("n_shared"))
        )

    def _seats_across_components(self, candidates: DataFrame) -> DataFrame:
        """Assign candidates to tiles of two blocks each for cross-component comparison.

        Each candidate outside its cell's largest component is compared with all others in the cell.
        Texts are replicated once per block, so each text's weight is capped at one block.
        """
        block_counts = (
            candidates.groupBy("cell", "component_id")
            .agg(F.sum(least(self.weight, lit(1))).alias("weight"))
            .groupBy("cell")
            .agg(
                max_by("component_id", "weight").alias("largest"),
                ceil(F.max("weight")).alias("n_inside"),
                ceil(F.sum("weight") - F.max("weight")).alias("n_outside"),
            )
            .where(col("n_outside") > 0)
        )
        in_largest = col("component_id") == col("largest")
        n_inside = col("n_inside")
        n_outside = col("n_outside")
        block = when(in_largest, n_outside + _assign_block(n_inside)).otherwise(
            _assign_block(n_outside)
        )
        n_paired_blocks = when(in_largest, n_outside).otherwise(n_outside + n_inside)
        tile = xxhash64("cell", least(block, "partner"), greatest(block, "partner"))
        return (
            lookup_join(candidates, block_counts, ["cell"], "inner")
            .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
            .select("doc_id", tile.alias("tile"))
        )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch per distinct shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicate_digests = (
        valid_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(col("first") < col("last"))
    )
    with_first_id = lookup_join(
        valid_sketches, duplicate_digests.drop("last"), ["digest"]
    )
    is_duplicate = coalesce("first", "doc_id") < col("doc_id")
    return with_first_id.where(~is_duplicate), with_first_id.where(is_duplicate).select(
        "doc_id", "first"
    )


def _cell_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every cell, with the number of bands each shares with the pivot."""
    bucket_members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    pivot_id = min_by("doc_id", shiftleft("n_shingles", 32) + F.hash("doc_id"))
    buckets = bucket_members.groupBy("bucket").agg(
        pivot_id.alias("cell"), count("*").alias("size")
    )
    return (
        lookup_join(
            bucket_members,
            buckets.where(col("size") > 1).drop("size"),
            ["bucket"],
            "inner",
        )
        .groupBy("cell", "doc_id", "n_shingles")
        .agg(count("*").alias("n_bands"))
    )


def _assign_tiles_with_pivots(members: DataFrame) -> DataFrame:
    """Assign each document to one tile in each of its top cells, ranked by shared bands.

    Each cell's pivot is replicated to all of its tiles.
    """
    non_pivots = members.where(col("doc_id") != col("cell"))
    top_cells = top_per_group(
        non_pivots,
        ["doc_id"],
        [desc("n_bands"), "cell"],
        MAX_CELLS_PER_DOCUMENT,
        "place",
    )
    tile = xxhash64("cell", _assign_block(col("n_tiles"))).alias("tile")
    return top_cells.select(
        explode(array("doc_id", "cell")).alias("doc_id"), tile
    ).distinct()


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "doc_id"), n_blocks)
