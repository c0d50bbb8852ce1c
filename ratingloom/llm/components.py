"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.spread import broadcast_or_salted_join, tidy
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.session import get_rows_per_task


@tidy
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each task first contracts its local edges (`a`, `b`) into stars. In each iteration, a node then
    takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and its other edges to the parents of both endpoints, halving path lengths until
    only stars remain. The input may contain duplicates, self-loops and edges in either direction.
    """
    edges = materialize(_contract_edges(_canonicalize_edges(links)))
    while not _is_star_forest(edges.df):
        min_neighbours_df = edges.df.groupBy("a").agg(F.min("b").alias("parent"))
        parents = Sized.of_numbers(min_neighbours_df, edges.n_rows, 2)
        dst_parents = parents.select(
            F.col("a").alias("b"), F.col("parent").alias("beyond")
        )
        joined_df = broadcast_or_salted_join(edges.df, parents, "a", by="b")
        joined_df = broadcast_or_salted_join(
            joined_df, dst_parents, "b", by="a", how="left"
        )
        updated_df = joined_df.selectExpr(
            "if(b = parent, a, parent) AS a", "coalesce(beyond, b) AS b"
        )
        edges = materialize(_canonicalize_edges(updated_df))
    return edges.df.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that `a` > `b`, and deduplicate."""
    return (
        links.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge has degree one."""
    by_node = edges.selectExpr(
        "stack(2, a, true, b, false) AS (node, is_greater)"
    ).groupBy("node")
    is_violation = F.expr("bool_or(is_greater) AND count(*) > 1 AS is_tangled")
    return not by_node.agg(is_violation).filter("is_tangled").count()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars in bounded-size chunks, preserving connected components."""
    flush_threshold = get_rows_per_task(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            n_buffered += len(batch)
            if n_buffered >= flush_threshold:
                yield _build_star_edges(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _build_star_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})
