"""Feature maps whose dot products approximate the Gaussian kernel.

A map's size depends on the number of features and the input dimension, not on the number of points. It is therefore
sent to every task, and transforming a table needs no shuffle.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, fields
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallymill.operators.kernels.arrays import (
    apply_in_chunks,
    kernel_block,
    to_list_array,
    to_matrix,
)
from tallymill.sources import files

EIGENVALUE_FLOOR = 1e-10

# Keeps angles finite, since the cosine of infinity is NaN.
MAX_COORDINATE = 1e290


class FeatureMap(ABC):
    """Base class for maps from vectors to features, with fixed parameters."""

    @property
    @abstractmethod
    def width(self) -> int:
        """The number of features."""

    @abstractmethod
    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of features per row of ``vectors``."""

    def paired_kernel(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise dot products of the features of ``left`` and ``right``."""
        return np.einsum("ij,ij->i", self.transform(left), self.transform(right))

    def features(self, vector_column: str = "vec") -> Column:
        """Return a column of features computed from a vector column."""

        @arrow_udf("array<double>")
        def compute_features(vectors: pa.Array) -> pa.Array:
            return to_list_array(apply_in_chunks(self.transform, to_matrix(vectors)))

        return compute_features(vector_column)

    def to_json(self) -> dict[str, Any]:
        """Serialize the parameters to a JSON-compatible dict."""
        parameters = {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }
        return {"kind": type(self).__name__, **parameters}

    @staticmethod
    def from_json(payload: dict[str, Any]) -> "FeatureMap":
        """Deserialize a feature map from the output of :meth:`to_json`."""
        map_class = {"FourierMap": FourierMap, "NystromMap": NystromMap}[
            payload["kind"]
        ]
        return map_class(
            **{
                name: np.array(v) if isinstance(v, list) else v
                for name, v in payload.items()
                if name != "kind"
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the map as a JSON file, so the same transform can be applied to new points."""
        files.commit_json(spark, path, self.to_json())

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureMap":
        """Load a saved feature map."""
        return FeatureMap.from_json(files.read_json(spark, path))


@dataclass(frozen=True, eq=False)
class FourierMap(FeatureMap):
    """Fourier feature map, where feature j is ``sqrt(2 / width) * cos(frequencies[j] @ x + phases[j])``."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def independent(
        cls, width: int, dimension: int, bandwidth: float, seed: int
    ) -> Self:
        """Sample random Fourier features (Rahimi and Recht, 2007)."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(scale=1 / bandwidth, size=(width, dimension)),
            rng.uniform(0, math.tau, width),
        )

    @classmethod
    def orthogonal(
        cls, width: int, dimension: int, bandwidth: float, seed: int
    ) -> Self:
        """Sample orthogonal random features (Yu et al., 2016), in blocks of ``dimension`` orthogonal frequencies."""
        rng = np.random.default_rng(seed)
        # The orthogonal factor of a Gaussian matrix's polar decomposition is a uniformly random rotation.
        u, _, vh = np.linalg.svd(
            rng.normal(size=(math.ceil(width / dimension), dimension, dimension))
        )
        directions = (u @ vh).reshape(-1, dimension)[:width]
        norms = np.sqrt(rng.chisquare(dimension, size=(width, 1)))
        return cls(directions * norms / bandwidth, rng.uniform(0, math.tau, width))

    @property
    def width(self) -> int:
        return len(self.phases)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        angles = vectors.clip(-MAX_COORDINATE, MAX_COORDINATE) @ self.frequencies.T
        angles += self.phases
        return np.cos(angles, out=angles) * math.sqrt(2 / self.width)


@dataclass(frozen=True, eq=False)
class NystromMap(FeatureMap):
    """Nystrom feature map: whitened kernel values between a point and the landmarks (Williams and Seeger, 2001)."""

    landmarks: np.ndarray
    whitening: np.ndarray
    bandwidth: float

    @classmethod
    def on(cls, landmarks: np.ndarray, bandwidth: float) -> Self:
        """Fit the map to ``landmarks``, which may contain duplicates.

        The whitening matrix is the symmetric inverse square root of the landmarks' kernel matrix.
        """
        if not len(landmarks):
            return cls(np.empty((0, 0)), np.empty((0, 0)), bandwidth)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel_block(landmarks, landmarks, bandwidth)
        )
        return cls(
            landmarks,
            eigenvectors
            / np.sqrt(eigenvalues.clip(min=EIGENVALUE_FLOOR))
            @ eigenvectors.T,
            bandwidth,
        )

    @property
    def width(self) -> int:
        return len(self.landmarks)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.empty((len(vectors), 0))
        return kernel_block(vectors, self.landmarks, self.bandwidth) @ self.whitening


FOURIER_METHODS = {"rff": FourierMap.independent, "orf": FourierMap.orthogonal}
