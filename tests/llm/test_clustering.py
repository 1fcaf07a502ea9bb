"""Tests for k-means with lower-bound pruning, checked against a brute-force reference."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stocklens.llm import queries
from stocklens.llm.clustering import (
    QuantizationGrid,
    assign_clusters,
    fit_clusters,
    fit_rotation,
    load_clusters,
    distance_lower_bounds,
    refine_clusters,
    save_clusters,
)
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.corpus import read_input_rows


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None].astype(np.int64) - centroids) ** 2).sum(axis=2)


def reference_kmeans(rows: list[tuple]) -> list[tuple]:
    def sampling_key(row: tuple) -> tuple:
        return (
            "z" if row[0] is None else sha256(f"3:{row[0]}".encode()).hexdigest()
        ), row[1]

    complete_rows = [
        row for row in rows if row[1] and len(row[1]) == 64 and None not in row[1]
    ]
    valid_rows = sorted(
        (row for row in complete_rows if all(map(isfinite, row[1]))), key=sampling_key
    )
    points = np.array([[floor(1024 * x) for x in vector] for _, vector in valid_rows])
    centroids = points[:8].copy()
    for _ in range(10):
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = (
                points[labels == label].sum(axis=0) // (labels == label).sum()
            )
    distances = pairwise_squared_distances(points, centroids)
    labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertias = [min_distances[labels == label].sum().item() for label in range(8)]
    return [
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for (vec_id, _), label, distance in zip(
            valid_rows, labels.tolist(), min_distances.tolist()
        )
    ]


def make_embeddings_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def run_clustering(spark, data_dir, rows: list[tuple]):
    pq.write_table(make_embeddings_table(rows), data_dir / "embeddings.parquet")
    return queries.embedding_clusters(spark, str(data_dir))


def test_embedding_clusters_query_matches_reference(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(small_dir, "embeddings")
    ]
    assert_rows_equal(
        queries.embedding_clusters(spark, small_dir), reference_kmeans(rows)
    )


def test_handles_ties_duplicates_empty_clusters_and_invalid_vectors(spark, tmp_path):
    grid_points = np.random.default_rng(0).integers(-1, 2, (200, 2)) / 512
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([0.5] * 63 + [x] for x in (None, nan, inf, -inf)),
    ]
    rows = [
        *enumerate(
            [
                *(point.tolist() + [9000.25] * 62 for point in grid_points),
                *invalid_vectors,
            ]
        )
    ]
    rows += [rows[0], rows[0], (1, rows[2][1]), (None, rows[3][1]), (None, None)]
    expected = reference_kmeans(rows)
    assert len(expected) == 204 and len({row[1] for row in expected}) < 8
    assert_rows_equal(run_clustering(spark, tmp_path, rows), expected)


def test_fewer_vectors_than_clusters(spark, tmp_path):
    rows = [(5, [-0.0001] * 63 + [1e6]), (None, [0.3] * 64)]
    assert_rows_equal(run_clustering(spark, tmp_path, rows), reference_kmeans(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    result_df = run_clustering(spark, tmp_path, rows)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert collect_tuples(result_df) == []


def test_lower_bounds_never_exceed_distances_and_prune_most_centroids(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 6)) @ rng.normal(size=(6, 64))
    table = make_embeddings_table(
        [*enumerate((vectors + rng.normal(3, 0.1, vectors.shape)).tolist())]
    )
    rotation = fit_rotation(
        spark.createDataFrame(table).select("embedding"), QuantizationGrid(), 8
    )
    points = QuantizationGrid().points(table["embedding"].combine_chunks())
    bounds = distance_lower_bounds(
        rotation.sketch(points), rotation.sketch(points[:50])
    )
    distances = pairwise_squared_distances(points, points[:50])
    assert (bounds <= distances).all()
    assert (bounds <= distances.min(axis=1, keepdims=True)).mean() < 0.03


def test_result_is_independent_of_axis_count_partitioning_and_extra_columns(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 5)).tolist()
    df = spark.createDataFrame(make_embeddings_table([*enumerate(vectors)]))
    df = df.withColumns(
        dict.fromkeys(["CLUSTER", "draw", "point", "a.b c"], lit("mine"))
    )
    model_a, model_b = (
        fit_clusters(
            df.repartition(n), k=4, rounds=2, grid=QuantizationGrid(5, 100), n_axes=n
        )
        for n in (1, 5)
    )
    assert (
        model_a.centroids == model_b.centroids
    ).all() and model_a.inertias == model_b.inertias
    assigned_df = assign_clusters(df, model_a)
    assert assigned_df.columns == [*df.drop("CLUSTER").columns, "cluster", "distance"]
    totals_df = assigned_df.groupBy("cluster").agg(count("*"), F.sum("distance"))
    assert_rows_equal(totals_df, zip(range(4), model_a.sizes, model_a.inertias))


def test_rejects_components_too_large_for_exact_distances(spark, tmp_path):
    with pytest.raises(OverflowError):
        run_clustering(spark, tmp_path, [(1, [1e30] * 64)])


@pytest.mark.parametrize("n_vectors", [0, 300])
def test_resuming_saved_model_matches_uninterrupted_fit(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(3).normal(size=(n_vectors, 5)).tolist()
    df = spark.createDataFrame(make_embeddings_table([*enumerate(vectors)]))
    partial_fit, full_fit = (
        fit_clusters(df, 4, n, grid=QuantizationGrid(5, 2 * 10**8), n_axes=2)
        for n in (1, 3)
    )
    save_clusters(spark, partial_fit, str(tmp_path))
    loaded = load_clusters(spark, str(tmp_path))
    assert (loaded.grid, loaded.sizes, loaded.inertias) == (
        partial_fit.grid,
        partial_fit.sizes,
        partial_fit.inertias,
    )
    resumed = refine_clusters(df, loaded, 2)
    assert (
        np.array_equal(resumed.centroids, full_fit.centroids)
        and resumed.inertias == full_fit.inertias
    )
    assert not n_vectors or 2**64 < sum(full_fit.inertias) < sum(partial_fit.inertias)


def test_refines_clusters_on_vectors_not_used_to_fit_rotation(spark):
    rng = np.random.default_rng(4)
    old = rng.normal(size=(100, 3)) * [9, 1, 1]
    new = rng.normal(2, 1, (200, 3)) * [1, 1, 9]
    old_df, new_df = (
        spark.createDataFrame(make_embeddings_table([*enumerate(v)]))
        for v in (old, new)
    )
    model = fit_clusters(old_df, k=3, rounds=1, grid=QuantizationGrid(3, 100), n_axes=1)
    points = np.floor(new * 100).astype(np.int64)
    expected = model.centroids.copy()
    labels = pairwise_squared_distances(points, expected).argmin(axis=1)
    for label in set(labels):
        expected[label] = points[labels == label].sum(axis=0) // (labels == label).sum()
    refined, refined_on_empty = (
        refine_clusters(df, model, 1) for df in (new_df, new_df.limit(0))
    )
    assert np.array_equal(refined.centroids, expected)
    assert (
        sum(refined.inertias)
        == pairwise_squared_distances(points, expected).min(axis=1).sum()
    )
    assert np.array_equal(
        refined_on_empty.centroids, model.centroids
    ) and refined_on_empty.sizes == (0, 0, 0)
