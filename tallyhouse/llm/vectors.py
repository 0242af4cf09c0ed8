"""Convert embedding columns to matrices and compute cosine similarity in double precision."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty, non-zero and finite, as cosines require."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


class Vectors(NamedTuple):
    """Vectors of equal dimension stored as matrix rows, with their L2 norms."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Load an Arrow column, scaling each row by a power of two so squares cannot overflow."""
        rows = (
            pc.list_flatten(column)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(column), -1)
        )
        rows = np.ldexp(rows, -np.frexp(abs(rows).max(axis=1, keepdims=True))[1])
        return cls(rows, np.sqrt((rows * rows).sum(axis=1)))

    def units(self) -> np.ndarray:
        """Return the rows normalized to unit length."""
        return self.rows / self.lengths[:, None]

    def cosines(
        self, indices: np.ndarray | int, other: Self, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair of rows.

        Identical pairs give identical results regardless of their position.
        """
        dot_products = (self.rows[indices] * other.rows[other_indices]).sum(axis=1)
        return dot_products / (self.lengths[indices] * other.lengths[other_indices])
