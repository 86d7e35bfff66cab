"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a unit vector is quantised with its own codebook, and the two codes identify its cell.
A query probes cells in order of the summed distance to their two centroids until it has enough
candidates, which are then reranked by exact cosine similarity.

Only the codebooks and the cell sizes are broadcast, and ``MAX_CENTROIDS`` bounds both. Entries are
split into equal-sized shards, so a large cell spans several, and queries are shuffled to the shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.documents import uniform
from basketworks.llm.texts import lengths_to_offsets
from basketworks.operators.joins import lookup
from basketworks.operators.ranking import top_n_per_group
from basketworks.sources.scratch import materialize
from basketworks.tasks import (
    Batches,
    Columns,
    arrow_schema,
    to_record_batch,
    map_batches,
)

MAX_CENTROIDS = 1024
SAMPLE_ROWS = 20_000
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 256, 8192
QUERY_BLOCK_ROWS = 2048

_ROWS_PER_CELL = 16
_LEAST_CANDIDATES = 128
_FOUND_SCHEMA = "query_id long, vec_id long, score double, cell int"


def filter_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector), dropping null ids and vectors that are null, zero or not entirely finite."""
    vectors = rows.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two to prevent overflow without changing any cosine."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=-1))


def _split_subvectors(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows / _norms(rows)[:, None], 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm because it does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, count: int, n_iterations: int = 12) -> np.ndarray:
    points = np.unique(points, axis=0) if points.size else points[:1]
    centroids = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(n_iterations):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _subvector_distances(
    rows: np.ndarray, codebooks: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        _distances(subvectors, codebook)
        for subvectors, codebook in zip(_split_subvectors(rows), codebooks, strict=True)
    ]


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells in order of their summed subvector distances, using the multi-sequence algorithm.

    The two sorted lists form a grid whose frontier is kept in a heap, so cells are expanded lazily.
    """
    rows = np.argsort(first_distances, kind="stable")
    columns = np.argsort(second_distances, kind="stable")
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    row_cells = (rows * len(second_distances)).tolist()
    column_cells = columns.tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield row_cells[row] + column_cells[column]
        if column + 1 < len(column_distances):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(row_distances):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def _rerank(queries: pa.Table, entries: pa.Table, count: int) -> Columns:
    """Return each query's nearest entries in its ``cells``, or among all entries if that column is absent."""
    if not queries.num_rows or not entries.num_rows:
        return [], [], [], []
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_scaled_matrix(entries["vector"])
    norms = _norms(vectors)
    shortlist_size = count + len(ids) - len(np.unique(ids))
    query_ids = queries["query_id"].to_numpy()
    matches = []
    scores = []
    for query_index, query in enumerate(_to_scaled_matrix(queries["vector"])):
        if "cells" in queries.column_names:
            probed_cells = queries["cells"][query_index].values.to_numpy()
            indices = _concat_ranges(
                np.searchsorted(cells, probed_cells),
                np.searchsorted(cells, probed_cells, "right"),
            )
        else:
            indices = np.arange(len(ids))
        indices = indices[ids[indices] != query_ids[query_index]]
        if len(indices) > shortlist_size:
            # A matrix product is fast but may round equal vectors differently, so use it only as a prefilter.
            approx_scores = vectors.take(indices, axis=0) @ query / norms[indices]
            indices = indices[
                approx_scores
                >= np.partition(approx_scores, -shortlist_size)[-shortlist_size] - 1e-9
            ]
        exact_scores = (vectors[indices] * query).sum(axis=1) / (
            norms[indices] * _norms(query)
        )
        order = np.lexsort((ids[indices], -exact_scores))
        top_k = order[
            np.sort(np.unique(ids[indices][order], return_index=True)[1])[:count]
        ]
        matches.append(indices[top_k])
        scores.append(exact_scores[top_k])
    indices = np.concatenate(matches)
    return (
        np.repeat(query_ids, list(map(len, matches))),
        ids[indices],
        np.concatenate(scores),
        cells[indices],
    )


def _top_k_per_query(matches: DataFrame, count: int) -> DataFrame:
    aggregations = F.max("score").alias("score"), F.max_by("cell", "score").alias(
        "cell"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(*aggregations)
    return top_n_per_group(
        deduplicated, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )


def _probe(
    layout: Broadcast, candidates: int, shard_rows: int, batches: Batches
) -> Iterator[Columns]:
    """Yield one row per (query, shard) pair to probe, with the cells to scan in that shard."""
    codebooks, sizes = layout.value
    offsets = lengths_to_offsets(sizes)
    sizes = sizes.tolist()
    for batch in batches:
        for query_index, query in enumerate(_to_scaled_matrix(batch["vector"])):
            probed_cells = []
            remaining = min(candidates, int(offsets[-1]))
            for cell in cells_by_distance(
                *(
                    distances[0]
                    for distances in _subvector_distances(query[None], codebooks)
                )
            ):
                if sizes[cell]:
                    probed_cells.append(cell)
                    remaining -= sizes[cell]
                    if remaining <= 0:
                        break
            cells = np.sort(probed_cells).astype(np.int32)
            starts = offsets[cells] // shard_rows
            stops = (offsets[cells + 1] - 1) // shard_rows + 1
            shards, n_cells = np.unique(
                _concat_ranges(starts, stops), return_counts=True
            )
            shard_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(n_cells).astype(np.int32),
                np.repeat(cells, stops - starts),
            )
            yield *batch.take(
                np.full(len(shards), query_index)
            ).columns, shards, shard_cells


@dataclass(frozen=True)
class Calibration:
    """The number of candidates needed per query, and the resulting recall on the sampled queries."""

    candidates: int
    recall: float


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over valid vectors. Queries are rows from ``filter_valid_vectors``.

    A query never matches its own id. Ties go to the smaller id, and a duplicate id is returned once,
    with its best score. Queries that share an id get one merged result list. Vectors whose dimension
    differs from the most common one are ignored.
    """

    entries: DataFrame
    dimension: int
    codebooks: list[np.ndarray]
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> MultiIndex:
        """Index the output of ``filter_valid_vectors``, fitting the codebooks on at most ``sample_rows`` rows."""
        most_common = (
            vectors.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if not most_common:
            return cls(
                vectors.withColumn("cell", F.lit(0)),
                0,
                [np.zeros((1, 0))] * 2,
                np.zeros(1, np.int64),
            )
        dimension, n_vectors = most_common
        vectors = vectors.filter(F.size("vector") == dimension)
        hashed = vectors.withColumn("draw", uniform("vec_id", "vector"))
        sample = (
            hashed.filter(F.col("draw") * n_vectors < sample_rows)
            .orderBy("draw")
            .limit(sample_rows)
            .toArrow()
        )
        points = _to_scaled_matrix(
            (sample if sample.num_rows else vectors.limit(1).toArrow())["vector"]
        )
        n_centroids = min(
            math.ceil(math.sqrt(n_vectors / _ROWS_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = [
            _k_means(subvectors, n_centroids)
            for subvectors in _split_subvectors(points)
        ]

        def assign_cells(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    chunk = batch.slice(start, 1024)
                    first, second = _subvector_distances(
                        _to_scaled_matrix(chunk["vector"]), codebooks
                    )
                    yield *chunk.columns, first.argmin(axis=1) * second.shape[
                        1
                    ] + second.argmin(axis=1)

        entries = materialize(
            map_batches(
                vectors, assign_cells, "vec_id long, vector array<double>, cell int"
            )
        )
        cells, counts = (
            column.to_numpy()
            for column in entries.groupBy("cell").count().toArrow().columns
        )
        sizes = np.bincount(
            cells, counts, len(codebooks[0]) * len(codebooks[1])
        ).astype(np.int64)
        return cls(entries, dimension, codebooks, sizes)

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return queries.filter(F.size("vector") == self.dimension).select(
            F.col("vec_id").alias("query_id"), "vector"
        )

    def _brute_force(self, queries: pa.Table, count: int) -> DataFrame:
        def scan(batches: Batches) -> Iterator[Columns]:
            return (
                _rerank(queries, pa.Table.from_batches([batch]), count)
                for batch in batches
            )

        return _top_k_per_query(map_batches(self.entries, scan, _FOUND_SCHEMA), count)

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float = 0.97,
        sample_rows: int = 200,
    ) -> Calibration:
        """Find the minimum number of candidates needed to reach ``target_recall``.

        Ground truth comes from a brute-force search for at most ``sample_rows`` queries. Clustered
        vectors need few candidates; uniformly distributed ones need a large share of the index.
        """
        sample = (
            self._comparable(queries)
            .orderBy(uniform("query_id"), "vector")
            .limit(sample_rows)
            .toArrow()
        )
        ground_truth = (
            self._brute_force(sample, count).select("query_id", "cell").toArrow()
        )
        min_candidates = max(_LEAST_CANDIDATES, count + 1)
        if not ground_truth.num_rows:
            return Calibration(min_candidates, 1.0)
        query_ids, true_cells = (column.to_numpy() for column in ground_truth.columns)
        depths = []
        distances = _subvector_distances(
            _to_scaled_matrix(sample["vector"]), self.codebooks
        )
        for query_id, first, second in zip(
            sample["query_id"].to_numpy(), *distances, strict=True
        ):
            summed = np.add.outer(first, second).ravel()
            depths.extend(
                self.cell_sizes[summed < summed[cell]].sum() + 1
                for cell in true_cells[query_ids == query_id]
            )
        candidates = max(
            int(np.quantile(depths, target_recall, method="higher")), min_candidates
        )
        return Calibration(candidates, float(np.mean(np.array(depths) <= candidates)))

    def _sharded_entries(self, shard_rows: int) -> DataFrame:
        """Assign entries to shards in cell order, hashing each id to an offset within its cell."""
        nonempty = np.flatnonzero(self.cell_sizes).astype(np.int32)
        spans = pa.table(
            {
                "cell": nonempty,
                "start": lengths_to_offsets(self.cell_sizes)[nonempty],
                "size": self.cell_sizes[nonempty],
            }
        )
        with_spans = self.entries.join(
            F.broadcast(self.entries.sparkSession.createDataFrame(spans)), "cell"
        )
        return with_spans.selectExpr(
            "vec_id",
            "vector",
            "cell",
            f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_rows} AS shard",
        )

    def search(self, queries: DataFrame, count: int, candidates: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the ``count`` nearest of at least ``candidates`` entries.

        Shards are sized to give one per shuffle partition, within the shard size limits. A hot shard is
        replicated once per query block, so task size does not grow with the index or the query count.
        """
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_rows = min(
            max(math.ceil(self.cell_sizes.sum() / n_partitions), MIN_SHARD_ROWS),
            MAX_SHARD_ROWS,
        )
        layout = queries.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.cell_sizes)
        )
        schema = "query_id long, vector array<double>, shard long, cells array<int>"
        probe = partial(_probe, layout, candidates, shard_rows)
        probes = materialize(map_batches(self._comparable(queries), probe, schema))
        block_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / QUERY_BLOCK_ROWS).alias("blocks")
        )
        salted_queries = lookup(probes, block_counts, ["shard"]).selectExpr(
            "query_id",
            "vector",
            "cells",
            "shard AS part",
            "pmod(xxhash64(query_id), blocks) AS block",
        )
        replicated_entries = lookup(
            self._sharded_entries(shard_rows), block_counts, ["shard"]
        ).selectExpr(
            "vec_id",
            "vector",
            "cell",
            "shard AS part",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        result_schema = arrow_schema(_FOUND_SCHEMA)

        def rerank(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [to_record_batch(_rerank(query_block, shard, count), result_schema)]
            )

        cogrouped = salted_queries.groupBy("part", "block").cogroup(
            replicated_entries.groupBy("part", "block")
        )
        nearest = _top_k_per_query(cogrouped.applyInArrow(rerank, _FOUND_SCHEMA), count)
        return nearest.select("query_id", "rank", "vec_id", "score")
