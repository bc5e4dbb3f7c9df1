"""Connected components over 64-bit node ids, using partition-local graph contraction.

Each iteration finds the components within bounded-size partitions and contracts each to a root.
The next iteration connects the different roots assigned to a node by different partitions. Roots
are chosen by a hash reseeded on each iteration, so even a long chain shrinks by a constant factor.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    xxhash64,
)

from viewloom.llm.arrays import mix64
from viewloom.llm.frames import left_join_results, stored, materialise_with_count
from viewloom.llm.tasks import map_partitions_by_key

LINKS_SCHEMA = "node long, root long"
LINKS_PER_PARTITION = 500_000


def find_local_roots(src: np.ndarray, dst: np.ndarray, seed: int = 0) -> pa.Table:
    """Map each ``node`` to the ``root`` of its component, considering only the given edges."""
    endpoints = np.concatenate([src, dst])
    priority = mix64(
        mix64(endpoints.view(np.uint64)) + np.uint64(seed * 0x2545F4914F6CD)
    )
    _, first_idx, dense_ids = np.unique(
        mix64(priority), return_index=True, return_inverse=True
    )
    src, dst = dense_ids.reshape(2, len(src))
    parent = np.arange(len(first_idx))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return pa.table(
        {"node": endpoints[first_idx], "root": endpoints[first_idx][parent]}
    )


def connected_components(
    links: DataFrame, links_per_part: int = LINKS_PER_PARTITION
) -> DataFrame:
    """Label each ``node`` with the ``root`` of its connected component.

    ``links`` is the union of any number of ``find_local_roots`` results.
    """
    labels_by_iteration = []
    while True:
        # A node has at most one root per partition, regardless of its degree.
        roots = stored(links.groupBy("node").agg(collect_set("root").alias("roots")))
        min_root = array_min("roots").alias("root")
        labels_by_iteration.append(roots.select("node", min_root))
        root_links = roots.select(explode("roots").alias("node"), min_root).filter(
            "node != root"
        )
        root_links, count = materialise_with_count(root_links.distinct())
        if not count:
            break
        contract_fn = partial(_contract, seed=len(labels_by_iteration))
        num_partitions = math.ceil(count / links_per_part)
        links = map_partitions_by_key(
            root_links,
            xxhash64("node", "root"),
            num_partitions,
            contract_fn,
            LINKS_SCHEMA,
        )

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        joined = left_join_results(
            previous_labels, labels.toDF("node", "later_root"), node=col("root")
        )
        labels = joined.select("node", coalesce("later_root", "root").alias("root"))
    return labels


def _contract(links: pa.Table, seed: int) -> pa.Table:
    return find_local_roots(links["node"].to_numpy(), links["root"].to_numpy(), seed)
