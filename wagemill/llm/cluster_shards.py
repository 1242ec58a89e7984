"""Partition unit vectors into overlapping shards of bounded size with hierarchical k-means."""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagemill.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array_to_matrix,
    matrix_to_list_array,
    mix_hash64,
)
from wagemill.llm.tasks import map_each_group
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.sources.scratch import materialize

MAX_CENTROIDS = 128
KMEANS_SAMPLE_SIZE = 4096
KMEANS_ITERATIONS = 5

# Approximate number of vectors a task compares with their cell's centroids in one batch.
ASSIGNMENT_BATCH_SIZE = 1024

# A cell that retains more than this fraction of its parent's vectors is a single dense cluster.
DENSE_CLUSTER_RATIO = 0.8


def assign_overlapping_shards(
    points: DataFrame, threshold: float, shard_size: int, overlap: int
) -> DataFrame:
    """Return one row per shard assignment: the ``vec_id`` and its shard id, ``group``.

    ``points`` has a ``unit`` vector and an initial ``cell``. Vectors from different initial cells
    never share a shard. Cells larger than ``shard_size`` are split by k-means. Each vector is
    assigned to its nearest centroid, and to others (up to ``overlap`` in total) if a neighbour at
    the similarity ``threshold`` could lie across the boundary. A dense cluster that k-means cannot
    split is hash-partitioned instead, and each pair of partitions forms a shard.
    """
    vectors = points.select("vec_id", "unit")
    assignments = points.selectExpr("vec_id", "cell", "bigint(NULL) AS parent_load")
    leaf_dfs = []
    while True:
        cell_sizes = summarize(assignments, ["cell"], "count(*) AS load").filter(
            "load > 1"
        )
        assignments = materialize(lookup(assignments, cell_sizes, ["cell"], "inner"))
        is_leaf = f"load <= {shard_size} OR (load > {DENSE_CLUSTER_RATIO} * parent_load) IS TRUE"
        leaf_dfs.append(assignments.filter(is_leaf))
        oversized = assignments.filter(f"NOT ({is_leaf})")
        if oversized.isEmpty():
            break
        assignments = materialize(
            _split_large_cells(
                oversized.join(vectors, "vec_id"), threshold, shard_size, overlap
            )
        )

    num_parts_expr = f"if(load <= {shard_size}, 1L, ceil(2 * load / {shard_size}))"
    return (
        union_all(leaf_dfs)
        .selectExpr("*", f"pmod(xxhash64(vec_id), {num_parts_expr}) AS part")
        .selectExpr("*", f"explode(sequence(0L, {num_parts_expr} - 1)) AS other")
        .filter(f"part <> other OR {num_parts_expr} = 1")
        .selectExpr(
            "vec_id",
            "xxhash64(cell, least(part, other), greatest(part, other)) AS group",
        )
    )


def _split_large_cells(
    oversized: DataFrame, threshold: float, shard_size: int, overlap: int
) -> DataFrame:
    sample = oversized.filter(
        f"pmod(xxhash64(vec_id, cell), load) < {KMEANS_SAMPLE_SIZE}"
    )
    centroids = map_each_group(
        sample.selectExpr(
            "cell AS group", "load", "xxhash64(cell, vec_id) AS lot", "unit"
        ),
        "lot",
        partial(_fit_centroids, threshold, shard_size / overlap / 2),
        "cell long, load long, vec_id long, unit array<double>",
    )
    num_batches_expr = f"ceil(load / {ASSIGNMENT_BATCH_SIZE})"
    all_batches_expr = f"explode(sequence(0L, {num_batches_expr} - 1)) AS batch"
    hashed_batch_expr = f"pmod(xxhash64(vec_id), {num_batches_expr}) AS batch"
    centroids_and_vectors = union_all(
        [
            centroids.selectExpr("*", all_batches_expr, "true AS is_centre"),
            oversized.selectExpr("*", hashed_batch_expr, "false AS is_centre"),
        ]
    )
    return map_each_group(
        centroids_and_vectors.selectExpr("*", "xxhash64(cell, batch) AS group"),
        "vec_id",
        partial(_assign_to_centroids, threshold, overlap),
        "vec_id long, cell long, parent_load long",
    )


def _fit_centroids(
    threshold: float, vectors_per_centre: float, rows: pa.RecordBatch
) -> list:
    """Run spherical k-means, merging centroids within ``threshold`` to keep dense clusters intact."""
    vectors = list_array_to_matrix(rows["unit"])
    centroids = vectors[
        : min(ceil(rows["load"][0].as_py() / vectors_per_centre), MAX_CENTROIDS)
    ]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids * 1e-9
        np.add.at(sums, np.argmax(vectors @ centroids.T, axis=1), vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= threshold, 1).any(axis=0)
        ]
    first_row_indices = np.zeros(len(centroids), int)
    cell = rows["group"].take(first_row_indices)
    cell_size = rows["load"].take(first_row_indices)
    return [cell, cell_size, np.arange(len(centroids)), matrix_to_list_array(centroids)]


def _assign_to_centroids(threshold: float, overlap: int, rows: pa.RecordBatch) -> list:
    is_centroid = rows["is_centre"].to_numpy(zero_copy_only=False)
    centroids = list_array_to_matrix(rows["unit"])[is_centroid]
    vectors = list_array_to_matrix(rows["unit"])[~is_centroid]
    scores = vectors @ centroids.T
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
    score_gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
        scores, nearest, axis=1
    )
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest[:, :1], nearest
    ]
    # If a boundary separates two neighbours, one is within half their distance of that boundary.
    vector_indices, ranks = np.nonzero(
        score_gaps <= centroid_distances * sqrt(2 - 2 * threshold) / 2
    )
    assigned = (
        rows.select(["vec_id", "cell", "load"])
        .filter(~is_centroid)
        .take(vector_indices)
    )
    centroid_ids = nearest[vector_indices, ranks].astype(np.uint64)
    child_cells = mix_hash64(
        assigned["cell"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64 + centroid_ids + 1
    )
    return [assigned["vec_id"], child_cells.view(np.int64), assigned["load"]]
