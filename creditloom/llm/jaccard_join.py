"""Exact Jaccard similarity self-join of word-shingle sets using prefix trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import connected_components
from creditloom.llm.corpus import select_texts_with_id, deduplicate_by_id, materialize
from creditloom.llm.set_trie import OrderedSet, SetTrie
from creditloom.llm.shingle_sets import compute_set_stats, build_ordered_sets
from creditloom.storage.scratch import create_scratch_folder, scratch_scope

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Target total weight of the sets in one trie. A set's weight is its size plus SET_WEIGHT, a fixed
# overhead that also limits the number of small sets per trie.
BLOCK_WEIGHT = 2**19
SET_WEIGHT = 512

_TILE_KEYS = ("group", "tile_row", "tile_column")


def find_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id`` for every document.

    Each document is represented by its set of ``words``-word shingles, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent, and ``component_id`` is the minimum id in the connected component.
    There are no false negatives.

    1. Order each set's shingles by frequency and deduplicate identical sets.
    2. Build candidate groups by prefix filtering: linked sets must share one of their rarest
       shingles. Each group is keyed by the first document with that shingle, so a set is shuffled
       only once for all shingles that map to the same key.
    3. Index each group's sets in a trie and probe it with all of them in one traversal. Each task
       emits only a spanning forest of its links.
    4. Split groups that are too large for one trie into blocks, then compare across blocks.

    Null or empty text has an empty set and no links. For duplicate ids, the row whose text sorts
    last is used. Rows with a null id are excluded.
    """
    result_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        set_stats, sets, duplicates, candidates = _prepare_join_inputs(
            docs, words, percent, block_weight
        )
        components = connected_components(
            _join_tiles(_build_intra_block_tiles(candidates), sets, percent)
        )
        oversized_groups = candidates.filter(F.col("blocks") > 1)
        if not oversized_groups.isEmpty():
            tiles = _build_cross_block_tiles(oversized_groups, components, block_weight)
            components = connected_components(
                components.union(_join_tiles(tiles, sets, percent))
            )

        roots = components.select(F.col("doc_id").alias("original"), "parent")
        duplicate_components = duplicates.join(roots, "original", "left").select(
            "doc_id", F.coalesce("parent", "original")
        )
        result = set_stats.join(
            components.union(duplicate_components), "doc_id", "left"
        ).select(
            "doc_id", "n_shingles", F.coalesce("parent", "doc_id").alias("component_id")
        )
        return materialize(result, result_folder)


def count_similar_documents(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id, n_links``, counting links as defined in :func:`find_near_duplicates`.

    Links are counted within tasks and never materialized. Counting still has to find every link,
    so all block pairs of an oversized group are compared. For large clusters of near duplicates,
    this is more expensive than computing the components.
    """
    result_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        set_stats, sets, duplicates, candidates = _prepare_join_inputs(
            docs, words, percent, block_weight
        )
        members = candidates.withColumn("component", F.col("doc_id"))
        doc_groups = candidates.groupBy("doc_id").agg(
            F.collect_list("group").alias("groups")
        )
        tiles = (
            _build_block_pair_tiles(members, "blocks", members)
            .join(doc_groups, "doc_id")
            .join(sets, "doc_id")
        )

        def count_links(tile: pa.Table) -> pa.Table:
            return _count_tile_links(tile, percent)

        tile_counts = tiles.groupBy(*_TILE_KEYS).applyInArrow(
            count_links, "doc_id long, n long"
        )
        identical_set_counts = sets.select("doc_id", F.col("documents") - 1)
        totals = materialize(
            tile_counts.union(identical_set_counts)
            .groupBy("doc_id")
            .agg(F.sum("n").alias("n_links"))
        )
        duplicate_totals = duplicates.join(
            totals.withColumnRenamed("doc_id", "original"), "original"
        )
        link_counts = totals.union(duplicate_totals.drop("original"))
        result = (
            set_stats.select("doc_id").join(link_counts, "doc_id", "left").fillna(0)
        )
        return materialize(result, result_folder)


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the lowest-id document per :func:`find_near_duplicates` component, plus null-id rows."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicates(docs, words, percent).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicates = duplicates.select("doc_id").hint("shuffle_hash")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _prepare_join_inputs(
    docs: DataFrame, words: int, percent: int, block_weight: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return stats for all sets, the distinct linkable sets, their duplicates and candidate groups."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    texts = deduplicate_by_id(select_texts_with_id(docs))
    set_stats = compute_set_stats(texts, words)
    sets, duplicates = _deduplicate_sets(
        build_ordered_sets(texts, set_stats, words, percent)
    )
    return (
        set_stats,
        sets,
        duplicates,
        materialize(
            _add_block_counts(
                materialize(_build_candidate_groups(sets, percent)), block_weight
            )
        ),
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets keyed by minimum id, and ``doc_id, original`` for the duplicates."""
    distinct_sets = materialize(
        sets.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("documents"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("elements").alias("elements"),
        )
    )
    canonical_ids = distinct_sets.select("digest", F.col("doc_id").alias("original"))
    duplicates = sets.join(canonical_ids, "digest").filter(
        F.col("doc_id") != F.col("original")
    )
    return distinct_sets.drop("digest"), duplicates.select("doc_id", "original")


def _build_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``group, doc_id, weight`` such that any two linked sets share a group.

    Uses prefix filtering: a match shares at least ``min_overlap`` of a set's shingles, so the
    rarest shared shingle cannot be among the set's ``min_overlap - 1`` most frequent.
    """
    min_overlap = F.expr(f"CAST((n_shingles * {percent} + 99) DIV 100 AS INT)")
    rarest_shingles = F.slice(
        "elements", min_overlap, F.size("elements") - min_overlap + 1
    )
    weight = (F.col("n_shingles") + SET_WEIGHT).alias("weight")
    postings = sets.select(
        "doc_id", weight, F.explode(rarest_shingles).alias("element")
    )
    groups = (
        postings.groupBy("element")
        .agg(F.min("doc_id").alias("group"), F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    return (
        postings.join(groups, "element").select("group", "doc_id", "weight").distinct()
    )


def _add_block_counts(members: DataFrame, block_weight: int) -> DataFrame:
    """Add each group's block count as ``blocks``, capping weights so any two sets fit in a block."""
    members = members.withColumn(
        "weight", F.least("weight", F.lit(max(1, block_weight // 2)))
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    return members.join(block_counts, "group")


def _assign_block(block_count_col: str, salt: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group", salt), block_count_col)


def _build_intra_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one self-join tile per block, with every set on both the build and probe sides.

    Oversized groups are hash-partitioned twice with different salts. The resulting blocks overlap,
    so a large cluster of near duplicates merges into one component with work linear in its size.
    """
    salts = F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int"))
    return candidates.withColumn("deal", F.explode(salts)).select(
        "group",
        F.col("deal").alias("tile_row"),
        _assign_block("blocks", F.col("deal")).alias("tile_column"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(True).alias("stored"),
        F.lit(True).alias("probing"),
    )


def _build_cross_block_tiles(
    oversized_groups: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles pairing all members of an oversized group with those outside its largest component.

    Pairs within the largest component are skipped because they are already connected.
    """
    component = F.coalesce("parent", "doc_id").alias("component")
    members = materialize(
        oversized_groups.join(components, "doc_id", "left").select(
            *oversized_groups.columns, component
        )
    )
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
    )
    members = members.join(
        largest_components.filter(F.col("outer_blocks") > 0), "group"
    )
    return _build_block_pair_tiles(
        members.filter(F.col("component") != F.col("core")), "outer_blocks", members
    )


def _build_block_pair_tiles(
    build_df: DataFrame, build_block_count_col: str, probe_df: DataFrame
) -> DataFrame:
    """Build one tile for each pair of build-side and probe-side blocks within a group."""

    def assign_tiles(
        df: DataFrame, tile_row: Column, tile_column: Column, is_build_side: bool
    ) -> DataFrame:
        tile_cols = tile_row.alias("tile_row"), tile_column.alias("tile_column")
        side_flags = F.lit(is_build_side).alias("stored"), F.lit(
            not is_build_side
        ).alias("probing")
        return df.select("group", *tile_cols, "doc_id", "component", *side_flags)

    def explode_block_ids(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    build_tiles = assign_tiles(
        build_df,
        _assign_block(build_block_count_col, F.lit(0)),
        explode_block_ids("blocks"),
        True,
    )
    return build_tiles.union(
        assign_tiles(
            probe_df,
            explode_block_ids(build_block_count_col),
            _assign_block("blocks", F.lit(0)),
            False,
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Join within each tile and return a spanning forest of its links as ``doc_id, parent``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, percent)

    by_tile = tiles.join(sets, "doc_id").groupBy(*_TILE_KEYS)
    return by_tile.applyInArrow(join_tile, "doc_id long, parent long")


def _find_tile_links(tile: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield build-side row indices with their matching probe-side indices, including self-matches."""
    sets = [
        OrderedSet(size, elements.values.to_numpy())
        for size, elements in zip(tile["n_shingles"].to_pylist(), tile["elements"])
    ]
    build_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probing")
    )
    if len(build_rows):
        trie = SetTrie([sets[row] for row in build_rows])
        for build_idx, probe_indices in trie.matches(
            [sets[row] for row in probe_rows], percent
        ):
            yield build_rows[build_idx], probe_rows[probe_indices]


def _find_spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    parents = components.copy()
    for row, matched_rows in _find_tile_links(tile, percent):
        roots = parents[component_indices[np.append(matched_rows, row)]]
        if roots.min() < roots.max():
            parents[np.isin(parents, roots)] = roots.min()
    is_merged = parents < components
    return pa.table({"doc_id": components[is_merged], "parent": parents[is_merged]})


def _count_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Count links per probe-side set. A pair that shares several groups counts only in the first."""
    doc_ids = tile["doc_id"].to_numpy()
    doc_counts = tile["documents"].to_numpy()
    current_group = tile["group"][0].as_py()
    earlier_groups = [
        {group for group in groups if group < current_group}
        for groups in tile["groups"].to_pylist()
    ]
    counts = np.zeros(len(tile), np.int64)
    for row, matched_rows in _find_tile_links(tile, percent):
        other_rows = matched_rows[doc_ids[matched_rows] != doc_ids[row]].tolist()
        counts[
            [
                other
                for other in other_rows
                if earlier_groups[row].isdisjoint(earlier_groups[other])
            ]
        ] += doc_counts[row]
    return pa.table({"doc_id": doc_ids, "n": counts}).filter(counts > 0)
