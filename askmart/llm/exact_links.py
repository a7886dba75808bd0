"""Exact Jaccard links within and between neighbourhoods of sets, without enumerating the pairs.

A large neighbourhood is split into three parts, two of which need no internal comparisons:

- The *core* lies within half the maximum distance of one centre. Jaccard distance is a metric, so
  all core sets are linked to each other, and their link counts can be computed directly.
- Outliers (``loners``) exceed half that distance through elements unique to them in the
  neighbourhood, as pages generated from one template do. No two outliers can be linked.
- The *rim* contains the remaining sets.

Each pair of parts that may contain links forms a *comparison group* (the ``meeting`` column), as do
the two sides of a border between neighbourhoods. Each group is split into tiles of two size-bounded
blocks, and the tiles are distributed evenly across tasks. A tile returns one row per linked set,
not one per link.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from askmart.llm.arrays import (
    label_connected_components,
    offsets_to_parent_indices,
    unpack_lists,
)
from askmart.llm.columns import let
from askmart.llm.scratch import materialise
from askmart.operators.joins import null_safe_join
from askmart.session import get_shuffle_partitions

# Up to this many sets are compared directly. Larger blocks are roughly capped by the next two limits.
SINGLE_TILE_SETS = 64
_SETS_PER_BLOCK = 1024
_ELEMENTS_PER_BLOCK = 1_000_000
_COLUMNS_PER_BATCH = 2048

_CORE, _LONERS, _RIM = "core", "loners", "rim"
_PART_PAIRS_TO_COMPARE = (
    (_RIM, _RIM),
    (_RIM, _CORE),
    (_RIM, _LONERS),
    (_CORE, _LONERS),
)
_SET_METADATA_COLUMNS = ["digest", "copies", "n_elements", "neighbourhood", "borders"]
_ELEMENT_COUNT_KEYS = ["neighbourhood", "n_sets", "element"]
_ELEMENT_COUNT_COLUMNS = [*_ELEMENT_COUNT_KEYS, "n_holders", "holder"]


def exact_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return rows of ``digest``, a connected ``partner`` and a partial ``n_links`` count.

    ``sets`` must be materialised. Each row has a unique ``digest``, its ``neighbourhood``, that
    neighbourhood's size (``n_sets``), the adjacent neighbourhoods (``borders``), its distinct
    ``elements`` and the number of ``copies`` it represents. A set's partial counts sum to the total
    copies of all other sets whose similarity to it meets the threshold.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets = sets.withColumn("n_elements", F.size("elements").cast("bigint"))
    is_large = col("n_sets") > SINGLE_TILE_SETS
    small_neighbourhoods = sets.where(~is_large).select(
        *_SET_METADATA_COLUMNS, lit(_RIM).alias("part")
    )
    set_metadata = materialise(
        small_neighbourhoods.union(_assign_parts(sets.where(is_large), min_similarity))
    )

    n_tasks = get_shuffle_partitions(sets.sparkSession)
    tile_links = (
        _assign_tiles(_assign_comparison_groups(set_metadata), n_tasks)
        .join(sets.select("digest", "copies", "elements"), "digest")
        .withColumn(
            "task", pmod(F.hash("meeting") + col("tile"), lit(n_tasks)).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "meeting", "tile")
        .applyInArrow(
            lambda tile: _compare(tile, min_similarity),
            "digest binary, partner binary, n_links bigint",
        )
    )
    return materialise(_build_core_links(set_metadata).union(tile_links))


def _assign_parts(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Assign each set a ``part``. The centre consists of the elements in a majority of the sets."""
    sets = sets.withColumn("holder", xxhash64("digest"))
    frequency = F.sum("n_holders")
    element_stats = (
        sets.select("neighbourhood", "n_sets", "holder", "elements")
        .mapInArrow(
            _count_elements,
            ", ".join(f"{name} bigint" for name in _ELEMENT_COUNT_COLUMNS),
        )
        .groupBy(_ELEMENT_COUNT_KEYS)
        .agg(
            when(frequency == 1, F.min("holder")).alias("holder"),
            when(2 * frequency > col("n_sets"), col("element")).alias("central"),
        )
    )
    centres = element_stats.where(isnull("holder")).groupBy("neighbourhood")
    centres = centres.agg(collect_list("central").alias("centre"))
    exclusive_counts = (
        element_stats.where(isnotnull("holder"))
        .groupBy("neighbourhood", "holder")
        .count()
    )

    def meets_threshold(
        intersection: Column, union: Column, threshold: Fraction
    ) -> Column:
        return intersection * threshold.denominator >= union * threshold.numerator

    size = col("n_elements")
    n_exclusive = zeroifnull("count")
    in_core = let(
        array_size(array_intersect("elements", "centre")).cast("bigint"),
        lambda overlap: meets_threshold(
            overlap, size + array_size("centre") - overlap, (1 + min_similarity) / 2
        ),
    )
    is_outlier = ~meets_threshold(
        size - n_exclusive, size + n_exclusive, min_similarity
    )
    part = when(col("in_core"), _CORE).when(is_outlier, _LONERS).otherwise(_RIM)
    with_centres = null_safe_join(sets, centres, ["neighbourhood"]).withColumn(
        "in_core", in_core
    )
    with_counts = null_safe_join(
        with_centres, exclusive_counts, ["neighbourhood", "holder"]
    )
    return with_counts.select(*_SET_METADATA_COLUMNS, part.alias("part"))


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into a set count and minimum ``holder`` per element."""
    for batch in batches:
        elements = batch["elements"].flatten()
        row_indices = pc.list_parent_indices(batch["elements"])
        for start in range(0, len(elements), _ELEMENTS_PER_BLOCK):
            chunk = slice(start, start + _ELEMENTS_PER_BLOCK)
            parent_rows = pa.table(
                batch.drop_columns("elements").take(row_indices[chunk])
            )
            grouped = parent_rows.append_column("element", elements[chunk]).group_by(
                _ELEMENT_COUNT_KEYS, use_threads=False
            )
            counts = grouped.aggregate([("holder", "count"), ("holder", "min")])
            yield from counts.rename_columns(_ELEMENT_COUNT_COLUMNS).to_batches()


def _build_core_links(set_metadata: DataFrame) -> DataFrame:
    members = set_metadata.where(col("part") == _CORE)
    cores = members.groupBy("neighbourhood").agg(
        F.min("digest").alias("partner"), F.sum("copies").alias("all_copies")
    )
    joined = null_safe_join(members, cores, ["neighbourhood"], "inner")
    return joined.selectExpr("digest", "partner", "all_copies - copies AS n_links")


def _assign_comparison_groups(set_metadata: DataFrame) -> DataFrame:
    """Return one row per set and comparison group (``meeting``), flagged left, right or both."""
    neighbourhood = col("neighbourhood")
    part = col("part")

    def build_membership(group_id: Column, is_left: Column, is_right: Column) -> Column:
        return struct(
            group_id.alias("meeting"),
            is_left.alias("is_left"),
            is_right.alias("is_right"),
        )

    def build_border_membership(other: Column) -> Column:
        return build_membership(
            xxhash64(sort_array(array(neighbourhood, other))),
            neighbourhood < other,
            neighbourhood > other,
        )

    internal_memberships = [
        build_membership(
            xxhash64(neighbourhood, lit(left), lit(right)), part == left, part == right
        )
        for left, right in _PART_PAIRS_TO_COMPARE
    ]
    memberships = inline(
        concat(
            array(*internal_memberships), transform("borders", build_border_membership)
        )
    )
    return set_metadata.select("digest", "n_elements", memberships).where(
        "is_left OR is_right"
    )


def _assign_tiles(memberships: DataFrame, n_tasks: int) -> DataFrame:
    """Replicate each set to every ``tile`` of its block. A group's left blocks are numbered first."""
    is_left = col("is_left")
    is_right = col("is_right")
    balanced_size = sqrt(count_if(is_left) / n_tasks * count_if(is_right))
    block_size = least(
        greatest(balanced_size, lit(SINGLE_TILE_SETS)), lit(_SETS_PER_BLOCK)
    )

    def count_blocks(side: Column) -> Column:
        n_elements = F.sum(when(side, col("n_elements")))
        return ceil(
            greatest(count_if(side) / block_size, n_elements / _ELEMENTS_PER_BLOCK)
        )

    block_counts = memberships.groupBy("meeting").agg(
        count_blocks(is_left).alias("n_left"), count_blocks(is_right).alias("n_right")
    )
    n_left = col("n_left")
    n_right = col("n_right")
    set_hash = xxhash64("digest")
    block_id = when(is_left, pmod(set_hash, n_left)).otherwise(
        n_left + pmod(set_hash, n_right)
    )
    other_block_ids = when(is_right, sequence(lit(0), n_left - 1)).otherwise(
        sequence(n_left, n_left + n_right - 1)
    )
    with_counts = null_safe_join(
        memberships,
        block_counts.where(least(n_left, n_right) > 0),
        ["meeting"],
        "inner",
    )
    block_pairs = with_counts.withColumn("own", block_id).withColumn(
        "other", explode(other_block_ids)
    )
    return block_pairs.selectExpr(
        "digest",
        "meeting",
        "least(own, other) * n_right + greatest(own, other) AS tile",
        "own <= other AS is_left",
        "own >= other AS is_right",
    )


def _compare(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Compare a tile's left sets with its right sets. Both sides may contain the same sets."""
    tile = tile.sort_by("digest")
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    elements, offsets = unpack_lists(tile["elements"].combine_chunks())
    sizes = np.diff(offsets)
    copies = tile["copies"].to_numpy()
    intersection = _compute_intersection_sizes(elements, offsets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    adjacency = (
        intersection * min_similarity.denominator >= union * min_similarity.numerator
    ) & (left[:, None] != right)

    n_links = np.zeros(len(tile), np.int64)
    n_links[left], n_links[right] = adjacency @ copies[right], copies[left] @ adjacency
    row_indices, col_indices = np.nonzero(adjacency)
    components = label_connected_components(
        len(tile), left[row_indices], right[col_indices]
    )
    linked_indices = np.flatnonzero(n_links)
    endpoints = [
        tile["digest"].take(indices)
        for indices in (linked_indices, components[linked_indices])
    ]
    return pa.table(
        [*endpoints, n_links[linked_indices]], ["digest", "partner", "n_links"]
    )


def _compute_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared elements."""
    codes, _ = pd.factorize(elements)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    row_indices = offsets_to_parent_indices(offsets)[shared_mask]
    col_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    n_columns = int(is_shared.sum())
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, n_columns - start)
        in_batch = (col_indices >= start) & (col_indices < start + width)
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
