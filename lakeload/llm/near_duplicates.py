"""Find near-duplicate pairs, or their connected components, with an n-gram Jaccard similarity self-join.

1. Count shingle frequencies across the corpus. Each set keeps only shingles that also occur elsewhere, rarest first.
2. Apply prefix filtering: two similar sets must share a shingle in their prefixes. The sets containing such a
   shingle form a *block* identified by their minimum key, so a cluster of near-duplicates maps to a few blocks
   instead of one per shingle.
3. Within a block, run each set as a T-occurrence query against the block's inverted lists. Sets that are already
   connected are skipped, so n near-duplicates need about n searches and produce about n edges.
4. Split blocks that are too large for one task into overlapping *tiles*. Any members left outside the block's
   largest component are then searched against all of its tiles, so no connection is missed.

These steps describe ``find_similar_groups``. ``find_similar_pairs`` returns every pair, so it does not skip
connected sets and searches every pair of tiles in a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from lakeload.llm import arrays
from lakeload.llm.chunks import CHUNK_BYTES, Chunk, ChunkedCorpus, CountLookup
from lakeload.llm.corpus import wrap_rows, select_text_columns
from lakeload.llm.divide_skip import divide_skip, build_inverted_lists
from lakeload.llm.shingles import ShingleSimilarity
from lakeload.llm.sieve import BloomFilterLookup
from lakeload.operators.graph import to_star_forest
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin

# Number of shingles a task indexes at a time. Each set adds a fixed overhead, which also bounds the number of sets.
TILE_WEIGHT = 1_000_000
_WEIGHT_PER_SET = 10_000

# One row per distinct text in a chunk. ``node`` is its minimum id and represents it in the similarity graph.
_SETS_SCHEMA = "key bigint, node bigint, doc_ids array<bigint>, size bigint, n_shared bigint, shared binary, prefix array<bigint>"
_EDGES_SCHEMA = "high bigint, low bigint"
_PAIR_COLUMNS = ("left_id", "right_id", "n_common", "n_union")
_SIZE_SORT_KEYS = [("size", "ascending"), ("key", "ascending")]


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts, with each text represented by its minimum document id.

    ``pairs`` has ``left_id`` (the smaller id), ``right_id``, and the shingle counts ``n_common`` and ``n_union``.
    ``membership`` has ``doc_id`` and ``representative_id`` for every input row.
    """

    pairs: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    chunk_bytes: int = CHUNK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> SimilarPairs:
    """Return each pair of similar texts once.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n(n - 1) / 2.

    Null texts are treated as empty, and texts without words are never paired. A text that only occurs with a null
    id is also never paired and has a null representative. An id with multiple texts can represent each of them.
    """
    rows = select_text_columns(docs)
    texts = pin(rows.groupBy("text").agg(F.min("doc_id").alias("doc_id")))
    sets = _build_shingle_sets(texts, similarity, chunk_bytes)
    members = _assign_blocks(sets, similarity, tile_weight)
    replicated = members.withColumn("own", _hash_to_tile("tiles", 1)).withColumn(
        "other", _explode_tiles("tiles")
    )
    cell = least("own", "other") * col("tiles") + greatest("own", "other")
    # Sets from the same tile are compared only in the diagonal cell, where the tile is paired with itself.
    side = when(col("own") == col("other"), col("key")).otherwise(col("own"))
    cells = _group_cell_members(
        replicated.select(
            "block", cell.alias("cell"), "key", "node", side.alias("side")
        ),
        sets,
    )
    schema = ", ".join(
        f"{name} bigint" for name in (*_PAIR_COLUMNS, "key", "other_key")
    )
    pairs = (
        cells.applyInArrow(lambda cell: _list_pairs(similarity, cell), schema)
        .distinct()
        .select(*_PAIR_COLUMNS)
    )

    digest = sha2("text", 256).alias("digest")
    representatives = texts.select(digest, col("doc_id").alias("representative_id"))
    return SimilarPairs(
        pairs,
        skew_aware_join(
            pin(rows.select("doc_id", digest)), representatives, "digest"
        ).drop("digest"),
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    chunk_bytes: int = CHUNK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) per input row.

    Null texts and texts without words have no shingles and match nothing. Rows with the same id are treated as
    connected. Rows with a null id are excluded from matching and get a null component. ``chunk_bytes`` and
    ``tile_weight`` only affect how the work is partitioned.
    """
    sets = _build_shingle_sets(docs, similarity, chunk_bytes)
    members = pin(_assign_blocks(sets, similarity, tile_weight))
    rows = sets.select(explode("doc_ids").alias("doc_id"), "node", "size")
    exact_edges = rows.where("size > 0 AND doc_id > node").select(
        col("doc_id").alias("high"), col("node").alias("low")
    )

    # Hash each member to two tiles so that a large cluster stays connected across tiles.
    tile = explode(
        array_distinct(array(_hash_to_tile("tiles", 1), _hash_to_tile("tiles", 2)))
    )
    star_forest = to_star_forest(
        exact_edges.unionByName(
            _find_edges(members.withColumn("cell", tile), sets, similarity)
        )
    )
    if (
        cells := _build_unresolved_cells(members, star_forest, tile_weight)
    ) is not None:
        star_forest = to_star_forest(
            star_forest.unionByName(_find_edges(cells, sets, similarity))
        )
    return skew_aware_join(
        rows, star_forest.withColumnRenamed("high", "doc_id"), "doc_id"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("low", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_similar_groups``, preserving all columns.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    groups = (
        find_similar_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = pin(groups.where("doc_id != component_id OR count > 1"))
    rows = wrap_rows(docs)
    deduplicated = (
        BloomFilterLookup(duplicates.select("doc_id"), "doc_id")
        .unmatched(rows)
        .select("row")
    )
    tied_ids = BloomFilterLookup(
        duplicates.where("doc_id = component_id").select("doc_id"), "doc_id"
    )
    if tied_ids.size:
        ties = tied_ids.matched(rows)
        deduplicated = deduplicated.union(
            ties.groupBy("doc_id").agg(min_by("row", "text").alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _build_shingle_sets(
    docs: DataFrame, similarity: ShingleSimilarity, chunk_bytes: int
) -> DataFrame:
    corpus = ChunkedCorpus.of(docs, chunk_bytes)
    build_rows = partial(_build_set_rows, similarity)
    return pin(
        corpus.apply_with_counts(
            lambda chunk: similarity.shingle_sets(chunk.texts)[0],
            build_rows,
            _SETS_SCHEMA,
        )
    )


def _build_set_rows(
    similarity: ShingleSimilarity, chunk: Chunk, count_of: CountLookup
) -> pa.Table:
    """Build the chunk's ``_SETS_SCHEMA`` rows. Sets with too few shared shingles to match store no shingles."""
    shingles, offsets = similarity.shingle_sets(chunk.texts)
    sizes = np.diff(offsets)
    set_indices = arrays.offsets_to_parent_indices(offsets)
    counts = count_of(shingles)
    n_shared = np.bincount(set_indices[counts > 1], minlength=len(sizes))
    prefix_sizes = n_shared - similarity.least_overlap(sizes) + 1
    can_match = (
        (prefix_sizes > 0)
        & (sizes > 0)
        & chunk.text_ids.is_valid().to_numpy(zero_copy_only=False)
    )
    n_shared = n_shared * can_match
    prefix_sizes = prefix_sizes * can_match

    positions = np.flatnonzero((counts > 1) & can_match[set_indices])
    shared = shingles[
        positions[
            np.argsort(set_indices[positions] << 32 | counts[positions], kind="stable")
        ]
    ].view(np.int64)
    shared_offsets = arrays.lengths_to_offsets(n_shared)
    prefixes = shared[arrays.concat_ranges(shared_offsets[:-1], prefix_sizes)]
    ids_by_text = chunk.doc_ids.take(np.argsort(chunk.text_of_row, kind="stable"))
    return pa.table(
        {
            "key": (chunk.number << 32) + np.arange(len(sizes)),
            "node": chunk.text_ids,
            "doc_ids": arrays.to_lists(
                ids_by_text, arrays.lengths_to_offsets(np.bincount(chunk.text_of_row))
            ),
            "size": sizes,
            "n_shared": n_shared,
            "shared": arrays.to_binary(shared, shared_offsets),
            "prefix": arrays.to_lists(
                prefixes, arrays.lengths_to_offsets(prefix_sizes)
            ),
        }
    )


def _assign_blocks(
    sets: DataFrame, similarity: ShingleSimilarity, tile_weight: int
) -> DataFrame:
    """Return one row per (set, block) assignment, with the number of ``tiles`` the block needs."""
    postings = sets.select(
        "key", "node", "size", "n_shared", posexplode("prefix").alias("rank", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("key").alias("block"),
        F.min("size").alias("least_size"),
        count("*").alias("holders"),
    )
    # Positional filter: if this is the first shingle two sets share, only it and later shingles can overlap.
    max_overlap = col("n_shared") - col("rank")
    can_match = (
        max_overlap * (100 + similarity.percent)
        >= (col("size") + col("least_size")) * similarity.percent
    )
    members = pin(
        skew_aware_join(
            postings, shingle_stats.where("holders > 1"), "shingle", "inner"
        )
        .where(can_match)
        .select(
            "block", "key", "node", (col("n_shared") + _WEIGHT_PER_SET).alias("weight")
        )
        .distinct()
    )
    blocks = members.groupBy("block").agg(
        count("*").alias("members"), _tile_count(tile_weight).alias("tiles")
    )
    return skew_aware_join(
        members, blocks.where("members > 1").drop("members"), "block", "inner"
    )


def _tile_count(tile_weight: int) -> Column:
    """Return 1 if the aggregated members fit in ``tile_weight``, otherwise enough tiles for any two to fit together."""
    n_tiles = least(ceil(F.sum("weight") * 2 / tile_weight), count("*"))
    return when(n_tiles > 2, n_tiles).otherwise(1)


def _hash_to_tile(tile_count_col: str, salt: int) -> Column:
    return pmod(xxhash64("block", "key", lit(salt)), tile_count_col)


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(tile_count_col) - 1))


def _build_unresolved_cells(
    members: DataFrame, star_forest: DataFrame, tile_weight: int
) -> DataFrame | None:
    """Pair each tile of a large block with each tile of the members outside its largest component, if any."""
    tiled = members.where("tiles > 1")
    if tiled.isEmpty():
        return None
    tiled = tiled.join(star_forest, col("node") == col("high"), "left")
    tiled = pin(tiled.withColumn("node", coalesce("low", "node")).drop("high", "low"))
    components = tiled.groupBy("block", "node").count()
    largest_components = components.groupBy("block").agg(
        F.max(struct("count", "node"))["node"].alias("main")
    )
    unresolved = pin(
        skew_aware_join(tiled, largest_components, "block", "inner")
        .where("node != main")
        .drop("main")
    )
    if unresolved.isEmpty():
        return None
    tile_counts = unresolved.groupBy("block").agg(
        _tile_count(tile_weight).alias("stray_tiles")
    )

    def assign_cells(df: DataFrame, query_tile: Column, tile: Column) -> DataFrame:
        replicated = (
            skew_aware_join(df, tile_counts, "block", "inner")
            .withColumn("row", query_tile)
            .withColumn("column", tile)
        )
        return replicated.select(
            "block",
            (col("row") * col("tiles") + col("column")).alias("cell"),
            "key",
            "node",
        )

    queries = assign_cells(
        unresolved, _hash_to_tile("stray_tiles", 3), _explode_tiles("tiles")
    )
    return queries.union(
        assign_cells(tiled, _explode_tiles("stray_tiles"), _hash_to_tile("tiles", 4))
    )


def _group_cell_members(cells: DataFrame, sets: DataFrame) -> GroupedData:
    """Join cell members to their shingles and group them by block and cell."""
    shared_shingles = sets.where("n_shared > 0").select("key", "size", "shared")
    return cells.join(shared_shingles, "key").groupBy("block", "cell")


def _find_edges(
    cells: DataFrame, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return edges that preserve the connected components of each cell's full similarity graph."""
    grouped = _group_cell_members(cells.select("block", "cell", "key", "node"), sets)
    return grouped.applyInArrow(
        lambda cell: _connect_components(similarity, cell), _EDGES_SCHEMA
    )


def _connect_components(similarity: ShingleSimilarity, cell: pa.Table) -> pa.Table:
    """Link each node to the minimum node in its component, skipping comparisons between already connected sets."""
    cell = cell.sort_by(_SIZE_SORT_KEYS)
    nodes = cell["node"].to_numpy()
    roots = nodes.copy()
    for match, query, _ in _iter_links(similarity, cell, roots):
        low, high = sorted((roots[match], roots[query]))
        roots[roots == high] = low
    return pa.table({"high": nodes[nodes > roots], "low": roots[nodes > roots]})


def _list_pairs(similarity: ShingleSimilarity, cell: pa.Table) -> pa.Table:
    """Return all similar pairs between a cell's sides, with set keys for deduplication across blocks."""
    cell = cell.sort_by(_SIZE_SORT_KEYS)
    nodes, keys, sizes, sides = (
        cell[name].to_numpy() for name in ("node", "key", "size", "side")
    )
    matches, queries, n_common = (
        np.array(list(_iter_links(similarity, cell, sides)), np.int64).reshape(-1, 3).T
    )
    pairs = (
        *np.sort([nodes[matches], nodes[queries]], axis=0),
        n_common,
        sizes[matches] + sizes[queries] - n_common,
    )
    return pa.table(
        dict(zip(_PAIR_COLUMNS, pairs), key=keys[matches], other_key=keys[queries])
    )


def _iter_links(
    similarity: ShingleSimilarity, cell: pa.Table, sides: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Query each set against earlier sets on other sides, yielding (match row, query row, overlap) per similar pair.

    The caller may merge ``sides`` between results.
    """
    shingles, offsets = arrays.from_binary(cell["shared"], "i8")
    sizes = cell["size"].to_numpy()
    n_shared = np.diff(offsets)
    candidate_mask = bytearray(len(sizes))
    is_candidate = np.frombuffer(candidate_mask, bool)

    for query, lists in enumerate(build_inverted_lists(shingles, offsets)):
        min_overlap = similarity.required_overlap(sizes, sizes[query])
        is_candidate[:query] = (
            (sides != sides[query])
            & (min_overlap <= np.minimum(n_shared, n_shared[query]))
        )[:query]
        if is_candidate.any():
            for candidate, overlap in divide_skip(
                lists, int(min_overlap[is_candidate].min()), candidate_mask
            ):
                if overlap >= min_overlap[candidate]:
                    yield candidate, query, overlap
                    is_candidate &= sides != sides[query]
