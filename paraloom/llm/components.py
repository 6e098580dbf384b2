"""Distributed connected components over an edge list, without collecting any component into a single task.

Two steps alternate until every node points directly to the minimum node of its component. Each task contracts its
local edges with union-find, then a join redirects each edge from its parent to that parent's minimum parent. These
are the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from paraloom.llm.columnar import ROW_BYTES, rebatch_by_size, rebatch_by_group
from paraloom.operators.joins import salted_join
from paraloom.runtime import materialize, materialize_with_metrics, new_scratch_path

EDGE_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_BLOCK = 1 << 19


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges while preserving connectivity: link each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(
        rebatch_by_size(batches, None, _EDGES_PER_BLOCK * ROW_BYTES), ["node"]
    ):
        nodes, parents = compute_spanning_edges(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with the minimum node of its component as ``parent``."""
    spark = edges_df.sparkSession
    scratch_path = new_scratch_path(spark)
    for iteration in count():
        # Unlike a checkpoint, writing to Parquet also resets the optimizer's size estimate, which each join multiplies.
        edges_df.repartition("node").sortWithinPartitions("node").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        ).write.parquet(f"{scratch_path}/{iteration}")
        forest_df = spark.read.schema(EDGE_SCHEMA).parquet(
            f"{scratch_path}/{iteration}"
        )
        endpoints_df = forest_df.unionByName(
            forest_df.select(col("parent").alias("node")), allowMissingColumns=True
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("degree")
        )
        internal_nodes_df = degrees_df.filter(
            col("lowest").isNotNull() & (col("degree") > 1)
        )
        shortcuts_df, metrics = materialize_with_metrics(
            internal_nodes_df.select(col("node").alias("parent"), "lowest"),
            nodes=F.count("*"),
        )
        if not metrics["nodes"]:
            return forest_df
        edges_df = salted_join(forest_df, shortcuts_df, ["parent"], "left").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def with_component_leaders(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``key`` struct in the component of each row's ``node``.

    Multiple rows may share a node. Keys with a null ``id`` sort last.
    """
    labeled_df = materialize(
        salted_join(
            members_df, find_component_roots(edges_df), ["node"], "left"
        ).select(*members_df.columns, coalesce("parent", "node").alias("root"))
    )
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    return salted_join(
        labeled_df, labeled_df.groupBy("root").agg(min_key.alias("leader")), ["root"]
    ).drop("root")
