"""PCA whitening of embeddings, which makes the top components uncorrelated with unit variance.

Duplicate texts share an embedding, so vectors are deduplicated first and each distinct vector is
processed once, weighted by its count. Tasks compute partial scatter matrices from batches of centred
vectors and Spark sums them, so only a dimension-by-dimension matrix is collected to the driver. The
whitened vectors are joined back to the input rows, with skewed keys spread across several tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    forall,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stockflow.llm.tables import broadcast_or_salted_join
from stockflow.storage import write_json_atomic, read_json, stored

# Components below this fraction of the largest variance are treated as floating-point noise.
_MIN_VARIANCE = 1e-11

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MODEL_FILENAME = "whitening.json"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the total ``weight``, weighted vector ``sums`` and top principal components.

    The columns of ``axes`` are the unit eigenvectors of the covariance matrix, in descending order of
    ``variances``. Each is signed so that its largest-magnitude element is positive. The covariance
    is normalised by the total weight (population covariance).
    """

    weight: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten vectors, which need not come from the training data."""
        return (vectors - self.sums / self.weight) @ (
            self.axes / np.sqrt(self.variances)
        )

    def column(self, embedding: Column | str) -> Column:
        """Return a column expression that whitens vectors without a shuffle, e.g. for search queries or streams.

        The result is null if the vector is null, has the wrong dimension, or contains a null or
        non-finite element.
        """
        vector = (col(embedding) if isinstance(embedding, str) else embedding).cast(
            "array<double>"
        )

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            values = (
                self.apply(_to_matrix(vectors.drop_null())).ravel()
                if valid_mask.any()
                else np.empty(0)
            )
            offsets = np.append(0, valid_mask.cumsum() * len(self.variances))
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values, mask=vectors.is_null()
            )

        return whiten(
            when(_is_valid_vector(vector) & (size(vector) == len(self.sums)), vector)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory without loss of precision."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        write_json_atomic(spark, f"{path}/{_MODEL_FILENAME}", fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = read_json(spark, f"{path}/{_MODEL_FILENAME}")
        sums = np.array(fields["sums"])
        variances = np.array(fields["variances"])
        axes = np.reshape(fields["axes"], (len(sums), len(variances)))
        return cls(fields["weight"], sums, axes, variances, fields["total_variance"])


class WhiteningResult(NamedTuple):
    """The whitened ``rows`` (``vec_id``, ``embedding``, ``whitened``) and the fitted model.

    ``identity_error`` is the maximum absolute difference between the output covariance and the identity matrix.
    """

    rows: DataFrame
    whitening: WhiteningModel
    identity_error: float


def quantise_embedding(embedding: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantise a vector to integers, with ``scale`` levels per unit, so near-duplicates become exact duplicates.

    Elements that are null, non-finite or large enough to risk overflow become null.
    """

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + offset)

    return transform(embedding, quantise_element)


def whiten_embeddings(
    embeddings: DataFrame,
    num_components: int | None = None,
    weight_by_count: bool = True,
) -> WhiteningResult:
    """Fit a whitening model on all of ``embeddings`` (``vec_id``, ``embedding``) and apply it.

    If ``weight_by_count`` is true, every row has equal weight. Otherwise every distinct vector does,
    which stops repeated boilerplate from dominating a component. Rows are dropped if their vector is
    null or empty, contains a null or non-finite element, or does not have the most common dimension
    (ties go to the largest). Null and duplicate IDs are passed through. Zero-variance directions
    cannot be whitened, so the result may have fewer than ``num_components`` components, or none.
    Components with equal variance get an arbitrary orthonormal basis.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(
        _is_valid_vector(col("embedding"))
    )
    distinct_df = stored(
        valid_df.groupBy("embedding").agg(count("*").alias("members")),
        "distinct-vectors",
    )
    dimension_counts_df = distinct_df.groupBy(size("embedding").alias("length")).agg(
        F.sum("members").alias("members")
    )
    dimension = (
        dimension_counts_df.agg(max_by("length", struct("members", "length"))).first()[
            0
        ]
        or 0
    )
    matches_dimension = size("embedding") == dimension
    distinct_df = distinct_df.filter(matches_dimension).withColumn(
        "weight", col("members") if weight_by_count else lit(1).cast("long")
    )

    model = _fit_whitening(distinct_df, dimension, num_components)
    whitened_df = stored(
        _apply_whitening(_with_digest(distinct_df), model), "whitened-vectors"
    )
    output_dimension = len(model.variances)
    _, _, covariance = _compute_moments(whitened_df, "whitened", output_dimension)
    joined_df = broadcast_or_salted_join(
        _with_digest(valid_df.filter(matches_dimension)),
        whitened_df,
        _DIGEST_COLUMNS,
        "vec_id",
        cells=size("whitened"),
    )
    identity_error = float(np.abs(covariance - np.eye(output_dimension)).max(initial=0))
    return WhiteningResult(
        joined_df.select("vec_id", "embedding", "whitened"), model, identity_error
    )


def _is_valid_vector(vector: Column) -> Column:
    return (size(vector) > 0) & forall(
        vector, lambda element: F.abs(element.cast("double")) < float("inf")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: xxhash64(lit(name), "embedding") for name in _DIGEST_COLUMNS}
    )


def _fit_whitening(
    df: DataFrame, dimension: int, num_components: int | None
) -> WhiteningModel:
    total_weight, sums, covariance = _compute_moments(df, "embedding", dimension)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        eigenvalues > _MIN_VARIANCE * eigenvalues.max(initial=0)
    )[::-1][:num_components]
    signs = [
        np.sign(eigenvectors[np.abs(eigenvectors[:, i]).argmax(), i])
        for i in top_indices
    ]
    return WhiteningModel(
        total_weight,
        sums,
        eigenvectors[:, top_indices] * signs,
        eigenvalues[top_indices],
        float(covariance.trace()),
    )


def _compute_moments(
    df: DataFrame, vector_col: str, dimension: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total weight, weighted sums and weighted covariance of a vector column.

    Uses a two-pass algorithm: the vectors are centred before they are multiplied, which avoids
    losing precision when the mean is far from zero.
    """
    weighted_df = df.select(vector_col, "weight")
    totals = _sum_over_batches(
        weighted_df,
        dimension + 1,
        lambda vectors, weights: np.append(weights @ vectors, weights.sum()),
    )
    total_weight = round(totals[-1])
    sums = totals[:-1]
    mean = sums / max(total_weight, 1)

    def compute_scatter_matrix(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = np.column_stack([vectors - mean, np.ones(len(vectors))])
        return (centred.T * weights) @ centred

    # The column of ones captures the residual mean left by rounding error, which is corrected below.
    moments = _sum_over_batches(
        weighted_df, (dimension + 1) ** 2, compute_scatter_matrix
    ).reshape(dimension + 1, -1) / max(total_weight, 1)
    return (
        total_weight,
        sums,
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]),
    )


def _sum_over_batches(
    df: DataFrame,
    output_size: int,
    batch_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the flattened ``batch_func(vectors, weights)`` element-wise, first within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(output_size)
        for batch in filter(len, batches):
            partial_sum += batch_func(
                _to_matrix(batch.column(0)),
                batch["weight"].to_numpy().astype(np.float64),
            ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(output_size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total


def _apply_whitening(df: DataFrame, model: WhiteningModel) -> DataFrame:
    passthrough_cols = [*_DIGEST_COLUMNS, "members", "weight"]

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = model.apply(_to_matrix(batch["embedding"]))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield batch.select(passthrough_cols).append_column(
                "whitened", pa.ListArray.from_arrays(offsets, values.ravel())
            )

    schema = ", ".join(
        [*(f"{name} long" for name in passthrough_cols), "whitened array<double>"]
    )
    return df.select(*passthrough_cols, "embedding").mapInArrow(
        whiten_partition, schema
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // len(vectors))
