"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from partyframe.plans.joins import dimension_join, measured
from partyframe.plans.storage import checkpoint_with_metrics

LINK_SCHEMA = "node long, root long"

# Edges are far smaller than the texts that shuffle partitions are sized for, and fewer tasks converge faster.
LINKS_PER_TASK = 100_000


def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` holds undirected edges between `node` and `root`. It is read twice, so it should be materialized.

    Each iteration contracts every partition's edges into stars, then applies pointer jumping to
    redirect each edge to its root's parent. Edges are partitioned by their larger endpoint, so the
    centre of a large star does not become a hot key.
    """
    n_tasks = 1 + links.count() // LINKS_PER_TASK
    while True:
        partitioned_df = (
            links.select("node", "root").repartition("node").coalesce(n_tasks)
        )
        stars_df, star_metrics = checkpoint_with_metrics(
            partitioned_df.mapInArrow(_contract_partition, LINK_SCHEMA),
            links=count("*"),
        )
        parents = measured(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        joined_df, jump_metrics = checkpoint_with_metrics(
            dimension_join(stars_df, parents, ["root"], "left"), jumps=count("parent")
        )
        if star_metrics["links"] == parents.n_rows and not jump_metrics["jumps"]:
            return stars_df
        links = joined_df.select("node", coalesce("parent", "root").alias("root"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, linking each node to the smallest node in its local component."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    links = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while links.size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        links = roots[links]
        links = links[:, links[0] != links[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
