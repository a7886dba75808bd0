"""Similar-set candidate generation with Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature. A run starts with all sets in one bucket. Each
bucket samples a few signature positions and splits on the tokens at those positions, so sets stay
in the same bucket as long as their sampled tokens match. A bucket becomes a leaf when

- it is small: its signatures are compared by brute force; or
- it is dense: it retained at least the fraction of its parent expected for sets at the threshold.
  Further splitting would not help, so all its members are emitted as one candidate group.

No bucket is dropped or truncated. Runs are repeated until a pair at the threshold is found with
the target probability, given the depths that the runs reached.

Candidate pairs are never enumerated. Instead, bucket members are grouped into *neighbourhoods*:
overlapping dense buckets are merged into one, and every other set is assigned to the smallest node
it was clustered with in a small bucket. A long chain of similar sets therefore becomes many small
neighbourhoods, each adjacent to only a few others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from askmart.llm.arrays import (
    label_connected_components,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    splitmix64,
    unpack_bytes,
    unpack_lists,
)
from askmart.llm.groups import merge_groups
from askmart.llm.scratch import materialise_with_metrics
from askmart.operators.joins import fits_broadcast, null_safe_join
from askmart.operators.rows import union_all

SIGNATURE_TOKENS = 128

# 16-bit tokens occasionally collide, which only produces extra candidates.
_TOKEN = np.dtype("<u2")
# Each set's paths are computed independently, so bucket sizes are only counted after this many splits.
_SPLITS_PER_SHUFFLE = 3
# Depth assumed when planning the initial runs. Deeper buckets trigger additional runs.
_EXPECTED_DEPTH = 15
_SETS_PER_BATCH = 1024


@dataclass(frozen=True)
class ChosenPath:
    """A search that finds each pair at or above ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return ``node, neighbourhood, borders`` for each ``(node, signature)`` with a candidate.

        Two similar sets either share a neighbourhood or list each other's in ``borders``.
        """
        buckets = self._buckets(signatures)
        is_small = col("size") <= self.small_bucket
        dense_components = merge_groups(
            buckets.where(~is_small).select("node", "least_node")
        )
        clusters = self._clusters(buckets.where(is_small), signatures)
        # A set has one row per bucket it belongs to, and each cluster lies within one small bucket.
        node_window = Window.partitionBy("node")
        cluster_window = Window.partitionBy("bucket", "least_node")
        min_labels = [
            F.min(name).over(node_window) for name in ("component", "least_node")
        ]
        adjacent = array_distinct(flatten(collect_set("met")))
        return (
            union_all(
                [clusters, dense_components.withColumn("least_node", col("node"))]
            )
            .withColumn("neighbourhood", coalesce(*min_labels))
            .withColumn("met", collect_set("neighbourhood").over(cluster_window))
            .groupBy("node", "neighbourhood")
            .agg(array_remove(adjacent, col("neighbourhood")).alias("borders"))
        )

    def runs_needed(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall needs, given the depths of completed runs.

        10% of the miss budget is reserved for pairs that share no bucket in the initial runs,
        because later runs only process the sets that were in a large bucket at that point.
        """
        planned_depths = list(depths)
        miss_budget = 1 - self.recall
        while (
            self.miss_chance(planned_depths) > 0.9 * miss_budget
            or self.miss_chance([_SPLITS_PER_SHUFFLE] * len(planned_depths))
            > 0.1 * miss_budget
        ):
            planned_depths.append(max(depths, default=_EXPECTED_DEPTH))
        return len(planned_depths) - len(depths)

    def miss_chance(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of these depths all miss a pair at the threshold."""
        n_matches = np.arange(SIGNATURE_TOKENS + 1)
        min_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.ones(len(n_matches))
        for depth, n_runs in Counter(depths).items():
            p_survival = np.ones(len(n_matches))
            for _ in range(depth):
                p_in_child = p_survival * n_matches / SIGNATURE_TOKENS
                p_survival = 1 - (1 - p_in_child) ** min_children * (
                    1 - p_extra_child * p_in_child
                )
            p_miss *= (1 - p_survival) ** n_runs
        p_miss[: self._least_agreement()] = 1
        return float(self._agreement_odds() @ p_miss)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the matching token count at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    def _least_agreement(self) -> int:
        """Return the minimum matching tokens for a pair. This cutoff uses 1% of the miss budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def _buckets(self, signatures: DataFrame) -> DataFrame:
        """Run the search until the target recall is met and return the leaf bucket members."""
        depths: list[int] = []
        all_levels, remaining = [], signatures
        while n_runs := self.runs_needed(depths):
            levels = self._run(remaining, range(len(depths), len(depths) + n_runs))
            all_levels += levels
            depths += [len(levels) * _SPLITS_PER_SHUFFLE] * n_runs
            remaining = signatures.join(
                all_levels[0].where("is_open"), "node", "left_semi"
            )
        return union_all(all_levels).where("NOT is_open")

    def _run(self, signatures: DataFrame, run_ids: range) -> list[DataFrame]:
        """Execute several runs together and return one DataFrame of bucket members per level."""
        root_columns = {
            "paths": lit(list(run_ids)).cast("array<bigint>"),
            "sizes": array_repeat(lit(2**62), len(run_ids)),
        }
        size = col("size")
        is_dense = size >= col("parent_size") * self.threshold**_SPLITS_PER_SHUFFLE
        split = partial(_split_buckets, self.threshold)
        active = signatures.withColumns(root_columns)
        levels = []
        while True:
            children = active.mapInArrow(
                split, "node long, path long, parent_size long"
            )
            bucket_stats = children.groupBy("path").agg(
                count("*").alias("size"), F.min("node").alias("least_node")
            )
            level = null_safe_join(
                children, bucket_stats.where(size > 1), ["path"], "inner"
            )
            level = level.withColumn("is_open", (size > self.small_bucket) & ~is_dense)
            level, n_open = materialise_with_metrics(level, count_if("is_open"))
            levels.append(level)
            if not n_open:
                return levels
            active = _with_buckets(signatures, level.where("is_open"))

    def _clusters(self, small_buckets: DataFrame, signatures: DataFrame) -> DataFrame:
        """Cluster each ``bucket``, labelling each matched ``node`` with its cluster's minimum node."""
        # Most small buckets recur across runs, so deduplicate them to compare each only once.
        bucket_nodes = small_buckets.groupBy("path").agg(
            collect_list("node").alias("nodes")
        )
        distinct_buckets = bucket_nodes.select(
            sort_array("nodes").alias("nodes")
        ).distinct()
        members = distinct_buckets.select(xxhash64("nodes"), explode("nodes")).toDF(
            "bucket", "node"
        )
        sets = sort_array(collect_list(struct("node", "signature"))).alias("sets")
        bucket_signatures = members.join(signatures, "node").groupBy("bucket").agg(sets)
        return bucket_signatures.select(
            "bucket", "sets.node", "sets.signature"
        ).mapInArrow(
            partial(_compare, self._least_agreement()),
            "bucket long, node long, least_node long",
        )


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute MinHash signatures for non-empty sets of 64-bit hashes."""
    keys = elements.astype(np.uint32)
    seeds = (
        splitmix64(np.arange(2 * SIGNATURE_TOKENS, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    tokens = np.empty((len(offsets) - 1, SIGNATURE_TOKENS), _TOKEN)
    permuted = np.empty_like(keys)
    for position, (mask, multiplier) in enumerate(seeds.reshape(-1, 2)):
        np.multiply(np.bitwise_xor(keys, mask, out=permuted), multiplier, out=permuted)
        tokens[:, position] = np.minimum.reduceat(permuted, offsets[:-1])
    byte_offsets = np.arange(len(offsets)) * SIGNATURE_TOKENS * _TOKEN.itemsize
    return pack_bytes(tokens.view(np.uint8).ravel(), byte_offsets)


def _with_buckets(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per set in ``members``, with the ``paths`` and ``sizes`` of its buckets."""
    members = members.select("node", "path", "size")
    node_buckets = members.groupBy("node").agg(
        collect_list(struct("path", "size")).alias("buckets")
    )
    node_buckets = node_buckets.selectExpr(
        "node", "buckets.path AS paths", "buckets.size AS sizes"
    )
    return signatures.join(
        broadcast(node_buckets) if fits_broadcast(members) else node_buckets, "node"
    )


def _split_buckets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each set's open buckets and emit one row per descendant bucket containing the set."""
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            chunk = batch.slice(start, _SETS_PER_BATCH)
            tokens = _unpack_signatures(chunk["signature"])
            paths, offsets = unpack_lists(chunk["paths"])
            paths = paths.view(np.uint64)
            row_indices = offsets_to_parent_indices(offsets)
            sizes, _ = unpack_lists(chunk["sizes"])
            for _ in range(_SPLITS_PER_SHUFFLE):
                parent_indices, branches = _sample_branches(threshold, paths)
                row_indices = row_indices[parent_indices]
                sizes = sizes[parent_indices]
                paths = splitmix64(
                    branches + tokens[row_indices, branches % SIGNATURE_TOKENS]
                )
            columns = [chunk["node"].take(row_indices), paths.view(np.int64), sizes]
            yield pa.record_batch(columns, ["node", "path", "parent_size"])


def _sample_branches(
    threshold: float, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an average of 1 / threshold branches per bucket, seeded only by the bucket's path."""
    path_hashes = splitmix64(paths)
    offsets = lengths_to_offsets(
        (1 / threshold + path_hashes / 2.0**64).astype(np.int64)
    )
    parent_indices = offsets_to_parent_indices(offsets)
    branch_indices = (np.arange(len(parent_indices)) - offsets[parent_indices]).astype(
        np.uint64
    )
    return parent_indices, splitmix64(path_hashes[parent_indices] + branch_indices)


def _compare(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all signature pairs within each bucket and cluster the matching nodes."""
    for batch in batches:
        nodes, offsets = unpack_lists(batch["node"])
        tokens = _unpack_signatures(batch["signature"].flatten())
        min_nodes = nodes.copy()
        has_match = np.zeros(len(nodes), bool)
        for start, end in pairwise(offsets):
            bucket_tokens = tokens[start:end]
            is_match = (bucket_tokens[:, None] == bucket_tokens).sum(
                axis=2, dtype=np.uint8
            ) >= least_agreement
            min_nodes[start:end] = nodes[
                start + label_connected_components(end - start, *np.nonzero(is_match))
            ]
            has_match[start:end] = is_match.sum(axis=1) > 1
        buckets = batch["bucket"].take(offsets_to_parent_indices(offsets))
        members = pa.record_batch(
            {"bucket": buckets, "node": nodes, "least_node": min_nodes}
        )
        yield members.filter(has_match)


def _unpack_signatures(packed: pa.Array) -> np.ndarray:
    return unpack_bytes(packed)[0].view(_TOKEN).reshape(-1, SIGNATURE_TOKENS)
