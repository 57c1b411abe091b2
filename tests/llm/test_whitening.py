"""Test embedding whitening against a NumPy SVD of the full data matrix."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stockflow.llm import jobs, tables
from stockflow.llm.whitening import WhiteningModel, whiten_embeddings
from tests.support import column, get_data_dir, to_sorted_tuples


def embeddings(spark, rows):
    """Build a DataFrame from (id, vector) rows, with extra columns to expose name collisions."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("weight", "members", "whitened", "n", "digest_low")
        }
    )


def whiten_with_svd(train_vectors, vectors, n_components):
    """Return whitened vectors and explained variance ratios.

    Uses the SVD of the centred training vectors to avoid forming a covariance matrix.
    """
    mean = train_vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train_vectors - mean, full_matrices=False)
    axes *= np.sign(axes[range(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    whitened = (vectors - mean) @ axes.T / singular_values * np.sqrt(len(train_vectors))
    return (
        whitened[:, :n_components],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_vectors_with_large_offset_are_weighted_by_count_or_once(
    spark, monkeypatch, count_copies
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_CELLS", 0 if count_copies else 10**6)
    rng = np.random.default_rng(0)
    distinct_vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e8
    vectors = np.vstack(
        [
            distinct_vectors,
            np.repeat(distinct_vectors[:1], 100, axis=0),
            distinct_vectors[5:20],
        ]
    )
    whitened_df, model, error = whiten_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), 4, count_copies
    )
    expected, explained = whiten_with_svd(
        vectors if count_copies else distinct_vectors, vectors, 4
    )
    assert np.allclose(
        column(whitened_df, "whitened"), expected, atol=1e-6
    ) and np.allclose(model.explained, explained)
    assert model.weight == (315 if count_copies else 200) and error < 1e-9


def test_job_matches_svd_reference_and_skips_invalid_vectors(spark, tmp_path):
    valid_rows = to_sorted_tuples(
        jobs.read_table(spark, get_data_dir("sf0.001"), "embeddings").select(
            "vec_id", "embedding"
        )
    )
    valid_rows += [(10**6 + n, valid_rows[0][1]) for n in range(50)]
    invalid_rows = [
        (-1, None),
        *((-2, [value] * 64) for value in (None, float("nan"), float("-inf"), 1e300)),
    ]
    embeddings(spark, valid_rows + invalid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = jobs.whitened_components(spark, str(tmp_path)).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: actual[name].to_numpy().reshape(len(valid_rows), 32)
        for name in actual.column_names
    }

    quantized = (
        np.floor(64 * np.array([vector for _, vector in valid_rows])).astype(np.int64)
        + 10**6
    )
    whitened, explained = whiten_with_svd(quantized, quantized, 32)
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(valid_rows)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(actual["whitened"], whitened, atol=1e-7) and np.allclose(
        actual["explained"], explained
    )
    assert 0 < actual["identity_error"].max() < 1e-10


def test_drops_invalid_rows_and_zero_variance_components(spark):
    valid_rows = [
        (None, [0.0, 7.0, 1.0]),
        (1, [-0.0, 7.0, 1.0]),
        (2, [2.0, 7.0, 1.0]),
        (2, [2.0, 7.0, 1.0]),
    ]
    invalid_rows = [
        (3, None),
        (4, []),
        (5, [1.0]),
        (6, [1.0, None, 1.0]),
        (7, [float("nan")] * 3),
        (8, [float("inf")] * 3),
    ]
    whitened_df = whiten_embeddings(embeddings(spark, valid_rows + invalid_rows)).rows
    assert to_sorted_tuples(whitened_df.drop("embedding")) == [
        (None, [-1.0]),
        (1, [-1.0]),
        (2, [1.0]),
        (2, [1.0]),
    ]


def test_saved_model_round_trips_and_whitens_new_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    train_vectors, new_vectors = np.split(
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) + 50, [50]
    )
    model = whiten_embeddings(
        embeddings(spark, enumerate(train_vectors.tolist())), 2
    ).whitening
    model.save(spark, str(tmp_path))
    loaded_model = WhiteningModel.load(spark, str(tmp_path))
    assert all(
        np.array_equal(value, vars(loaded_model)[name])
        for name, value in vars(model).items()
    )

    def whiten(vectors):
        return column(
            embeddings(spark, enumerate(vectors)).withColumn(
                "new", loaded_model.column("embedding")
            ),
            "new",
        )

    invalid_vectors = [None, [], [1.0], [1.0, None, 1.0], [float("nan")] * 3]
    actual = whiten(
        [*new_vectors[:4].tolist(), *invalid_vectors, *new_vectors[4:].tolist()]
    )
    assert np.allclose(
        actual[:4] + actual[9:], whiten_with_svd(train_vectors, new_vectors, 2)[0]
    )
    assert actual[4:9] == whiten(invalid_vectors) == [None] * 5 and whiten([]) == []


def test_equal_variances_produce_identity_covariance(spark):
    corners = [(n, [float(n % 2), float(n // 2)]) for n in range(4)]
    whitened = np.array(
        column(whiten_embeddings(embeddings(spark, corners)).rows, "whitened")
    )
    assert np.allclose(whitened.T @ whitened / 4, np.eye(2))


@pytest.mark.parametrize("rows", [[], [(n, [0.1, 0.7]) for n in range(3)]])
def test_empty_or_constant_input_produces_no_components(spark, tmp_path, rows):
    assert column(whiten_embeddings(embeddings(spark, rows)).rows, "whitened") == [
        []
    ] * len(rows)
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_components(spark, str(tmp_path)).isEmpty()
