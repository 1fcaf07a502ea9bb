"""Exact k-means on quantized embeddings, using a PCA lower bound to prune most centroids cheaply.

Each vector is stored with a sketch: its leading principal components and its residual norm. The
squared distance between two sketches is the squared projected distance plus the squared difference
of the residual norms, which by the triangle inequality never exceeds the true one. Centroids that
are not pruned are compared by exact integer distance, so the rotation never affects the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    lit,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from stocklens.llm.columns import list_array, struct_array, with_struct_fields
from stocklens.llm.steps import as_table
from stocklens.session import register_pickle_by_value
from stocklens.sources.formats import read_parquet, write_parquet

register_pickle_by_value(__name__)

# Lower bounds are reduced by this fraction of the squared norms to allow for rounding error.
ROUNDING_TOLERANCE = 1e-6
# Squared distances between points with at most this norm fit in 64 bits.
MAX_VECTOR_NORM = 1.5e9

ASSIGNMENT_TYPE = pa.struct({"cluster": pa.int32(), "distance": pa.int64()})


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of ``dimensions`` components to integers using ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 1024

    def holds(self, vector: Column) -> Column:
        """Check that a vector has the expected dimension and only finite components."""
        # The NaN check returns null if a component is null, which also filters out the row.
        is_finite = (array_min(vector) > -inf) & (array_max(vector) < inf)
        return (
            (size(vector) == self.dimensions) & ~array_contains(vector, nan) & is_finite
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        points = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        points = points.reshape(-1, self.dimensions)
        if _squared_norms(points).max(initial=0) > MAX_VECTOR_NORM**2:
            raise OverflowError(
                "squared distances could pass 64 bits; choose a smaller scale"
            )
        return points.astype(np.int32)


@dataclass(frozen=True)
class PcaRotation:
    """The mean of the points and their leading principal ``axes``, one per column."""

    mean: np.ndarray
    axes: np.ndarray

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leading principal components, followed by its residual norm."""
        centered = points - self.mean
        projected = centered @ self.axes
        residual_norm = np.sqrt(_squared_norms(centered - projected @ self.axes.T))
        return np.column_stack([projected, residual_norm]).astype(np.float32)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def distance_lower_bounds(
    sketches: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Return pairwise lower bounds on the squared distances between the sketched points."""
    sketches = sketches.astype(np.float64)
    other_sketches = other_sketches.astype(np.float64)
    squared_norm_sums = _squared_norms(sketches)[:, None] + _squared_norms(
        other_sketches
    )
    return (
        squared_norm_sums * (1 - ROUNDING_TOLERANCE) - 2 * sketches @ other_sketches.T
    )


@dataclass(frozen=True)
class KMeansModel:
    """Integer ``centroids`` indexed by cluster id, with cluster ``sizes`` and ``inertias``."""

    grid: QuantizationGrid
    rotation: PcaRotation
    centroids: np.ndarray
    sizes: tuple[int, ...] = ()
    inertias: tuple[int, ...] = ()

    def nearest(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster id (lowest on ties) and its squared distance."""
        bounds = distance_lower_bounds(sketches, self.rotation.sketch(self.centroids))
        labels = bounds.argmin(axis=1)
        distances = _squared_norms(points - self.centroids[labels])
        bounds[np.arange(len(points)), labels] = inf
        for cluster_id, centroid in enumerate(self.centroids):
            indices = np.flatnonzero(bounds[:, cluster_id] <= distances)
            exact = _squared_norms(points[indices] - centroid)
            best = distances[indices]
            is_better = (exact < best) | (
                (exact == best) & (cluster_id < labels[indices])
            )
            labels[indices[is_better]], distances[indices[is_better]] = (
                cluster_id,
                exact[is_better],
            )
        return labels, distances


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    binary_type = pa.binary(vectors.shape[1] * vectors.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(vectors), [None, pa.py_buffer(vectors)]
    ).cast(pa.binary())


def _unpack_vectors(packed: pa.Array, dtype: type) -> np.ndarray:
    width = len(packed[0].as_py())
    fixed_width = packed.cast(pa.binary(width))
    data = fixed_width.buffers()[1].slice(
        fixed_width.offset * width, len(packed) * width
    )
    return np.frombuffer(data, dtype).reshape(len(packed), -1)


def _sum_over_batches(
    df: DataFrame, batch_fn, shape: tuple[int, int], value_type: pa.DataType
) -> np.ndarray:
    """Sum ``batch_fn`` results element-wise, first within each partition and then in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.ravel(
            sum(batch_fn(batch) for batch in batches if batch.num_rows)
        ).tolist()
        yield pa.record_batch(
            {"cell": np.arange(len(cells)), "value": pa.array(cells, value_type)}
        )

    partials_df = df.mapInArrow(
        sum_partition, f"cell long, value {from_arrow_type(value_type).simpleString()}"
    )
    sums = np.zeros(shape, object)
    for cell, value in partials_df.groupBy("cell").agg(F.sum("value")).collect():
        sums.flat[cell] = int(value) if pa.types.is_decimal(value_type) else value
    return sums


def fit_rotation(
    vectors: DataFrame, grid: QuantizationGrid, n_axes: int
) -> PcaRotation:
    """Fit PCA on all rows of the single-column DataFrame ``vectors``."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([np.ones(batch.num_rows), grid.points(batch[0])])
        return augmented.T @ augmented

    sums = _sum_over_batches(
        vectors, compute_moments, (grid.dimensions + 1,) * 2, pa.float64()
    ).astype(np.float64)
    moments = sums / max(sums[0, 0], 1)
    mean = moments[0, 1:]
    _, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    return PcaRotation(mean, axes[:, ::-1][:, :n_axes].copy())


def _materialize_sketches(
    vectors: DataFrame, grid: QuantizationGrid, rotation: PcaRotation
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in (grid.points(batch[0]) for batch in batches):
            yield pa.record_batch(
                [_pack_vectors(points), _pack_vectors(rotation.sketch(points))], names
            )

    names = ["point", "sketch"]
    return as_table(vectors.mapInArrow(sketch_batches, "point binary, sketch binary"))


def _compute_cluster_totals(sketches_df: DataFrame, model: KMeansModel) -> np.ndarray:
    """Return the exact point count, inertia and vector sum for each cluster."""
    shape = len(model.centroids), model.grid.dimensions + 2

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        points = _unpack_vectors(batch["point"], np.int32)
        labels, distances = model.nearest(
            points, _unpack_vectors(batch["sketch"], np.float32)
        )
        sums = np.zeros(shape, object)
        for cluster_id in np.unique(labels):
            members = np.flatnonzero(labels == cluster_id)
            vector_sum = points[members].sum(axis=0, dtype=np.int64).tolist()
            sums[cluster_id] = [
                len(members),
                sum(distances[members].tolist()),
                *vector_sum,
            ]
        return sums

    return _sum_over_batches(
        sketches_df, compute_batch_totals, shape, pa.decimal128(38, 0)
    )


def fit_clusters(
    embeddings: DataFrame,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
    grid: QuantizationGrid = QuantizationGrid(),
    n_axes: int = 16,
) -> KMeansModel:
    """Run up to ``rounds`` iterations of Lloyd's algorithm on valid ``(vec_id, embedding)`` rows.

    Centroids are initialized to the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``.
    Each iteration updates them to the floor of their cluster mean; empty clusters keep their
    centroid. Stops early on convergence. Iterations scan the stored sketches and shuffle only sums.

    Vectors that are null, have the wrong dimension, or contain null or non-finite values are
    skipped. Duplicate rows all count. During initialization, null ids sort last and equal ids are
    ordered by vector. With fewer than ``k`` vectors, each becomes a centroid, so empty input yields
    none. Vectors that could overflow 64-bit distances raise an error. Other columns are ignored.
    """
    valid_df = embeddings.where(grid.holds(col("embedding")))
    sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    hashed_df = valid_df.select(sample_hash.alias("draw"), "embedding")
    seed_rows = hashed_df.orderBy(asc_nulls_last("draw"), "embedding").take(k)
    centroids = grid.points(
        pa.array([row[1] for row in seed_rows], pa.list_(pa.float64()))
    )
    rotation = fit_rotation(valid_df.select("embedding"), grid, n_axes)
    return refine_clusters(
        embeddings, KMeansModel(grid, rotation, centroids.astype(np.int64)), rounds
    )


def refine_clusters(
    embeddings: DataFrame, model: KMeansModel, rounds: int
) -> KMeansModel:
    """Continue :func:`fit_clusters` for up to ``rounds`` iterations, on the same or updated data.

    Cluster ids are preserved, and the rotation is reused because its bounds hold for any vectors.
    Sizes and inertias are recomputed on ``embeddings``, so ``rounds=0`` only evaluates the fit.
    Empty input leaves all centroids unchanged, with a size of 0.
    """
    if not len(model.centroids):
        return model
    vectors = embeddings.select("embedding").where(model.grid.holds(col("embedding")))
    sketches_df = _materialize_sketches(vectors, model.grid, model.rotation)
    totals = _compute_cluster_totals(sketches_df, model)
    for _ in range(rounds):
        sizes, sums = totals[:, :1], totals[:, 2:]
        new_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), model.centroids
        )
        if np.array_equal(new_centroids, model.centroids):
            break
        model = replace(model, centroids=new_centroids.astype(np.int64))
        totals = _compute_cluster_totals(sketches_df, model)
    return replace(model, sizes=tuple(totals[:, 0]), inertias=tuple(totals[:, 1]))


def save_clusters(spark: SparkSession, model: KMeansModel, path: str) -> None:
    """Save the model as a single Parquet row, for assignment or refinement in a later job."""
    arrays = {
        "mean": pa.array(model.rotation.mean),
        "axes": pa.array(model.rotation.axes.ravel()),
        "centroids": pa.array(model.centroids.ravel()),
        "sizes": pa.array(model.sizes, pa.int64()),
        "inertias": pa.array(model.inertias, pa.decimal128(38, 0)),
    }
    row = {name: list_array([len(values)], values) for name, values in arrays.items()}
    row |= {"dimensions": [model.grid.dimensions], "scale": [model.grid.scale]}
    write_parquet(spark.createDataFrame(pa.table(row)), path)


def load_clusters(spark: SparkSession, path: str) -> KMeansModel:
    """Load a model exactly as saved by :func:`save_clusters`."""
    row = read_parquet(spark, path).first()
    rotation = PcaRotation(
        np.array(row.mean), np.reshape(row.axes, (row.dimensions, -1))
    )
    centroids = np.array(row.centroids, np.int64).reshape(-1, row.dimensions)
    totals = tuple(row.sizes), tuple(map(int, row.inertias))
    return KMeansModel(
        QuantizationGrid(row.dimensions, row.scale), rotation, centroids, *totals
    )


def assign_clusters(embeddings: DataFrame, model: KMeansModel) -> DataFrame:
    """Return rows with a valid ``embedding``, adding their ``cluster`` and squared ``distance``.

    Ties go to the lowest cluster id. Duplicate rows and other columns are preserved, but output
    columns overwrite input columns of the same name. A model with no centroids returns no rows.
    """

    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = model.grid.points(vectors)
        labels, distances = model.nearest(points, model.rotation.sketch(points))
        return struct_array(ASSIGNMENT_TYPE, cluster=labels, distance=distances)

    is_assignable = model.grid.holds(col("embedding")) & lit(len(model.centroids) > 0)
    assignment = arrow_udf(assign_batch, from_arrow_type(ASSIGNMENT_TYPE))("embedding")
    return with_struct_fields(
        embeddings.where(is_assignable), assignment, ASSIGNMENT_TYPE
    )
