"""3x3 linear algebra on columns, for fitting one small model per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

Vector = Sequence[Column]
Matrix = Sequence[Vector]


def dot(left: Vector, right: Vector) -> Column:
    return left[0] * right[0] + left[1] * right[1] + left[2] * right[2]


def determinant(matrix: Matrix) -> Column:
    return dot(matrix[0], _cross(matrix[1], matrix[2]))


def adjugate(matrix: Matrix) -> list[list[Column]]:
    """Return the adjugate (inverse times determinant) of a matrix, which must be symmetric."""
    first, second, third = matrix
    return [_cross(second, third), _cross(third, first), _cross(first, second)]


def _cross(left: Vector, right: Vector) -> list[Column]:
    return [
        left[i] * right[j] - left[j] * right[i] for i, j in ((1, 2), (2, 0), (0, 1))
    ]
