"""Validation for vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def vector_invalid_reason(vector_col: str, dimensions: int) -> Column:
    """Return ``no_vector``, ``wrong_length`` or ``not_finite``, or null if the vector is valid."""
    # Spark sorts NaN above infinity, so the array_max check catches both.
    return expr(f"""CASE
            WHEN {vector_col} IS NULL THEN 'no_vector'
            WHEN size({vector_col}) != {dimensions} THEN 'wrong_length'
            WHEN exists({vector_col}, element -> element IS NULL)
                OR array_max({vector_col}) >= double('Infinity')
                OR array_min({vector_col}) <= double('-Infinity') THEN 'not_finite'
        END""")
