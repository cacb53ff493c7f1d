"""Approximate nearest neighbour search by Euclidean distance, using a distributed kd-tree.

Vectors are projected to a low-dimensional space. The top levels of the tree, fitted on a bounded
sample, partition the vectors into blocks of bounded size. Each task builds its block's subtree.

A query first searches its home block to get an upper bound on its k-th neighbour distance. It then
probes only the blocks that the chi-square test in ``projected_search`` cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wagelens.functions.sampling import SEED
from wagelens.llm.kd_tree import Splits
from wagelens.llm.projected_search import (
    BlockIndex,
    chi_square_quantile,
    projection_matrix,
    squared_search_radius,
)
from wagelens.llm.tasks import to_ragged, map_batches
from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import top_n_per_group

_BLOCK_KEYS = ["cell", "part"]
_VECTOR_SCHEMA = "id long, vector array<double>"
_SAMPLE_PER_CELL = 8


@dataclass(frozen=True)
class IndexShape:
    """Index sizing: the number of projected dimensions, the vectors and queries per search call,
    and the maximum sample size for fitting the top levels of the tree."""

    projections: int = 12
    block_vectors: int = 16_384
    block_queries: int = 1024
    sample_vectors: int = 65_536


class NeighbourIndex:
    """An approximate nearest neighbour index over the valid vectors in ``rows``.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate rows are all indexed, and other
    columns are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shape: IndexShape = IndexShape(),
    ) -> None:
        self._key = key
        self._vector = vector
        self._shape = shape
        vectors = self._usable(rows)
        self._splits = self._fit_top(vectors)
        with_cells = checkpoint(self._in_cells(vectors))
        # Duplicate vectors always map to the same cell, so split cells into parts to limit skew.
        num_parts = ceil(count("*") / shape.block_vectors).cast("int").alias("parts")
        self._cells = measure(with_cells.groupBy("cell").agg(num_parts))
        self._blocks = self._in_blocks(with_cells, col("copy"))

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 0.97
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, the neighbour id and its exact distance, ``score``.

        Each valid query gets up to ``k`` nearest neighbours, with ties broken by the smaller id.
        Each true neighbour is found with probability at least ``confidence``; 1 makes the search
        exhaustive. Rows with the query's own id are excluded. Queries are deduplicated by id,
        keeping the smallest vector. Empty input returns no rows.
        """
        quantile = chi_square_quantile(confidence, self._shape.projections)
        unique_queries = (
            self._usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
        )
        home_probes = checkpoint(
            self._in_blocks(self._in_cells(unique_queries), col("id"))
        )
        home_matches = checkpoint(
            self._visit(home_probes.withColumn("bound", lit(math.inf)), k, quantile)
        )

        kth_squared_distance = when(count("*") == k, F.max("squared")).alias("bound")
        bounds = home_matches.groupBy("id").agg(kth_squared_distance)
        with_bounds = home_probes.join(bounds, "id", "left").fillna(math.inf, ["bound"])
        other_matches = self._visit(
            checkpoint(self._other_blocks(with_bounds, quantile)), k, quantile
        )
        scored = home_matches.union(other_matches).withColumn("score", sqrt("squared"))
        top_k = top_n_per_group(scored, ["id"], ["score", "neighbour"], k)
        return top_k.select("id", "position", "neighbour", "score").toDF(
            "query_id", "rank", self._key, "score"
        )

    def _usable(self, rows: DataFrame) -> DataFrame:
        vector = col(self._vector).cast("array<double>")
        is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
        is_valid = (
            isnotnull(self._key) & is_finite & exists(vector, lambda value: value != 0)
        )
        id_col = col(self._key).cast("long").alias("id")
        return rows.filter(is_valid).select(vector.alias("vector"), id_col)

    def _fit_top(self, vectors: DataFrame) -> Splits:
        shape, num_vectors = self._shape, vectors.count()
        target_cells = min(
            num_vectors // shape.block_vectors,
            shape.sample_vectors // _SAMPLE_PER_CELL - 1,
        )
        points = np.empty((0, shape.projections))
        if target_cells > 0:
            sampled = vectors.filter(
                pmod(xxhash64("id"), lit(num_vectors)) < shape.sample_vectors
            )
            project = partial(_project_batches, shape.projections)
            projected = map_batches(sampled, "id long, point array<double>", project)
            sorted_sample = (
                projected.orderBy("id", "point").limit(shape.sample_vectors).toArrow()
            )
            points = _to_matrix(
                sorted_sample["point"].combine_chunks(), shape.projections
            )
        return Splits(points, target_cells.bit_length())

    def _in_cells(self, vectors: DataFrame) -> DataFrame:
        assign = partial(_assign_cells, self._splits, self._shape.projections)
        with_cells = map_batches(
            vectors.select("vector", "id"), f"{_VECTOR_SCHEMA}, cell int", assign
        )
        return with_cells.withColumn("copy", monotonically_increasing_id())

    def _in_blocks(self, with_cells: DataFrame, salt: Column) -> DataFrame:
        part = pmod(F.hash(salt), coalesce("parts", lit(1))).alias("part")
        return lookup(with_cells, self._cells, ["cell"]).select(
            "id", "vector", "cell", part
        )

    def _other_blocks(self, queries: DataFrame, quantile: float) -> DataFrame:
        """Replicate each query to every block within its search radius, except its home block."""
        with_home = queries.select(
            "vector", "id", "bound", struct(*_BLOCK_KEYS).alias("home")
        )
        schema = f"{_VECTOR_SCHEMA}, bound double, home struct<cell: int, part: int>, cell int"
        route = partial(_route_queries, self._splits, self._shape.projections, quantile)
        cells = lookup(map_batches(with_home, schema, route), self._cells, ["cell"])
        blocks = cells.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        return blocks.filter(struct(*_BLOCK_KEYS) != col("home")).drop("home", "parts")

    def _visit(self, probes: DataFrame, k: int, quantile: float) -> DataFrame:
        """Run the queries routed to each block, salting the queries and replicating hot blocks."""
        num_salts = (
            ceil(count("*") / self._shape.block_queries).cast("int").alias("shifts")
        )
        salt_counts = measure(probes.groupBy(*_BLOCK_KEYS).agg(num_salts))
        queries = lookup(probes, salt_counts, _BLOCK_KEYS).withColumn(
            "shift", pmod(F.hash("id"), "shifts")
        )
        all_salts = explode(sequence(lit(0), col("shifts") - 1))
        blocks = lookup(self._blocks, salt_counts, _BLOCK_KEYS).withColumn(
            "shift", all_salts
        )
        projections = self._shape.projections

        def search_group(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(query_batch, block, projections, k, quantile)

        cogrouped = queries.groupBy(*_BLOCK_KEYS, "shift").cogroup(
            blocks.groupBy(*_BLOCK_KEYS, "shift")
        )
        return cogrouped.applyInArrow(
            search_group, "id long, neighbour long, squared double"
        )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours retrieved; equally close ones count as hits."""
    max_distances = exact.groupBy("query_id").agg(F.max("score").alias("limit"))
    num_hits = (
        approximate.join(max_distances, "query_id")
        .filter(col("score") <= col("limit"))
        .count()
    )
    num_expected = exact.count()
    return num_hits / num_expected if num_expected else 1.0


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to at least ``min_width`` columns."""
    rows = to_ragged(vectors)
    matrix = np.zeros((len(rows), rows.lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def _project_vectors(vectors: np.ndarray, projections: int) -> np.ndarray:
    return vectors @ projection_matrix(vectors.shape[1], projections, SEED)


def _project_batches(
    projections: int, batches: Iterator[list[pa.Array]]
) -> Iterator[list]:
    for vectors, ids in batches:
        yield [ids, list(_project_vectors(_to_matrix(vectors), projections))]


def _assign_cells(
    splits: Splits, projections: int, batches: Iterator[list[pa.Array]]
) -> Iterator[list]:
    for vectors, ids in batches:
        yield [
            ids,
            vectors,
            splits.cells_of(_project_vectors(_to_matrix(vectors), projections)),
        ]


def _route_queries(
    splits: Splits, projections: int, quantile: float, batches: Iterator[list[pa.Array]]
) -> Iterator[list]:
    for vectors, ids, bounds, home_blocks in batches:
        points = _project_vectors(_to_matrix(vectors), projections)
        for row, (point, bound) in enumerate(
            zip(points, bounds.to_numpy(), strict=True)
        ):
            cells = np.flatnonzero(
                splits.squared_gaps(point)
                <= squared_search_radius(bound, quantile, point)
            )
            row_indices = np.full(len(cells), row)
            yield [
                *(
                    column.take(row_indices)
                    for column in (ids, vectors, bounds, home_blocks)
                ),
                cells,
            ]


def _search_block(
    queries: pa.Table, block: pa.Table, projections: int, k: int, quantile: float
) -> pa.Table:
    combined = pa.concat_arrays([*queries["vector"].chunks, *block["vector"].chunks])
    vectors = _to_matrix(combined)
    num_queries = len(queries)
    points = _project_vectors(vectors, projections)
    index = BlockIndex(
        block["id"].to_numpy(), vectors[num_queries:], points[num_queries:]
    )
    ids = queries["id"].to_numpy()
    bounds = queries["bound"].to_numpy()
    results = [
        index.search(ids[row], vectors[row], points[row], k, quantile, bounds[row])
        for row in range(num_queries)
    ]
    return pa.table(
        {
            "id": np.repeat(ids, [len(neighbours) for neighbours, _ in results]),
            "neighbour": np.concatenate(
                [ids[:0], *(neighbours for neighbours, _ in results)]
            ),
            "squared": np.concatenate(
                [bounds[:0], *(squared for _, squared in results)]
            ),
        }
    )
