"""Connected components, contracted locally in each task and then merged with Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators.joins import join_lookup_salted
from shelfloom.workspace import materialize, release


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent < node``. In each iteration a
    node keeps its smallest parent and relinks its other parents to it, and every edge is shortcut
    to the grandparent, which halves long chains (based on Liu and Tarjan: Simple Concurrent
    Labeling Algorithms for Connected Components, 2019). Iterates until no edge changes.
    """
    edges = edges.withColumn("moved", F.lit(True))
    while not edges.filter("moved").isEmpty():
        edges, previous_edges = materialize(_contract(edges)), edges
        release(previous_edges)
    return edges.select("node", F.col("parent").alias("root"))


def _contract(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent"))
    joined = join_lookup_salted(
        edges, min_parents.toDF("parent", "above"), "parent", "node"
    )
    # This join key is never skewed: tasks emit only a spanning forest, so a node has few parents.
    joined = joined.join(min_parents.toDF("node", "least"), "node")

    src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("least")
    )
    dst = F.coalesce("above", "parent")
    moved = (src != F.col("node")) | (dst != F.col("parent"))
    return (
        joined.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst), moved)
        .toDF("node", "parent", "moved")
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )
