"""Conversions between star ratings, class labels and class ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from moodmill.config import CLASSES, STAR_LABELS


def _map_values(column: str, mapping: dict) -> Column:
    when_clauses = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return expr(f"CASE {column} {when_clauses} END")


def rating_to_label(rating_col: str) -> Column:
    """Map a rating of one to five stars to its class label, or null for any other value."""
    return _map_values(rating_col, STAR_LABELS)


def is_valid_label(label_col: str) -> Column:
    """Check whether the label exactly matches one of ``CLASSES``."""
    return col(label_col).isin(*CLASSES)


def class_id(label_col: str) -> Column:
    """Map a label to its index in ``CLASSES``, or null for an unknown label."""
    return _map_values(label_col, {name: index for index, name in enumerate(CLASSES)})


def class_name(class_id_col: str) -> Column:
    return _map_values(class_id_col, dict(enumerate(CLASSES)))


def counts_per_class(label_col: str = "label") -> list[Column]:
    """Return the count aggregates ``n_negative``, ``n_neutral`` and ``n_positive``."""
    return [expr(f"count_if({label_col} = '{name}') AS n_{name}") for name in CLASSES]
