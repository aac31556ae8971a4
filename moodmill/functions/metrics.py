"""Classification metrics as expressions over a confusion matrix.

The matrix is a flat array of nine counts, ordered by true class and then by predicted class. It
is built with one partial aggregation over the predictions, and every metric is derived from it.
Division by zero returns 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, row_number, try_divide

from moodmill.config import CLASSES, N_CLASSES

_CLASS_IDS = range(N_CLASSES)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion(true_col: str = "class_id", pred_col: str = "predicted") -> Column:
    """Aggregate true and predicted class ids into a confusion matrix named ``confusion``."""
    cells = (
        f"count_if({true_col} = {t} AND {pred_col} = {p})"
        for t in _CLASS_IDS
        for p in _CLASS_IDS
    )
    return expr(f"array({', '.join(cells)}) AS confusion")


def sum_confusion_matrices() -> Column:
    """Aggregate the matrices in ``confusion`` with an element-wise sum."""
    cells = (f"sum(confusion[{i}])" for i in range(N_CLASSES**2))
    return expr(f"array({', '.join(cells)}) AS confusion")


def metric(name: str) -> Column:
    """Compute a metric from the ``confusion`` column, aliased as ``name``.

    Supported names are ``n_cases``, ``accuracy``, ``majority_share``, ``precision_macro``,
    ``recall_macro``, ``f1_macro``, ``f1_weighted``, ``f1_micro``, ``ignored_classes`` and
    ``recall_<class>``. Macro averages exclude classes absent from both labels and predictions.
    """
    return expr(f"{_METRICS[name]} AS {name}")


def metrics(*names: str) -> list[Column]:
    return [metric(name) for name in names]


def rank_by_f1(*tie_breakers: str) -> Column:
    """Rank classifiers (one row each) from 1 by descending ``f1_macro``, to nine decimals."""
    return row_number().over(
        Window.orderBy(F.round("f1_macro", 9).desc(), *tie_breakers)
    )


def class_reports() -> Column:
    """Return one struct per class with its label, counts, precision, recall and F1."""
    reports = (f"""struct('{CLASSES[c]}' AS label, {_support(c)} AS support,
            {_predicted_count(c)} AS n_predicted, {_precision(c)} AS precision,
            {_recall(c)} AS recall, {_f1(c)} AS f1)""" for c in _CLASS_IDS)
    return expr(f"array({', '.join(reports)})")


def confusion_cells() -> Column:
    """Return one struct per cell with both labels, the count and its share of the true class."""
    cells = (
        f"""struct('{CLASSES[t]}' AS label, '{CLASSES[p]}' AS predicted,
            {_cell(t, p)} AS n_cases, {_safe_divide(_cell(t, p), _support(t))} AS row_share)"""
        for t in _CLASS_IDS
        for p in _CLASS_IDS
    )
    return expr(f"array({', '.join(cells)})")


def _sum(exprs: Iterable[str]) -> str:
    return f"({' + '.join(exprs)})"


def _safe_divide(numerator: str, count: str) -> str:
    """Divide by ``count`` clamped to at least 1. Assumes the numerator is 0 when the count is."""
    return f"({numerator} / greatest({count}, 1))"


def _cell(true_id: int, pred_id: int) -> str:
    return f"confusion[{true_id * N_CLASSES + pred_id}]"


def _support(c: int) -> str:
    return _sum(_cell(c, pred_id) for pred_id in _CLASS_IDS)


def _predicted_count(c: int) -> str:
    return _sum(_cell(true_id, c) for true_id in _CLASS_IDS)


def _precision(c: int) -> str:
    return _safe_divide(_cell(c, c), _predicted_count(c))


def _recall(c: int) -> str:
    return _safe_divide(_cell(c, c), _support(c))


def _f1(c: int) -> str:
    return _safe_divide(f"2 * {_cell(c, c)}", f"{_support(c)} + {_predicted_count(c)}")


def _macro_average(class_metric: Callable[[int], str]) -> str:
    n_present_classes = _sum(
        f"int({_support(c)} + {_predicted_count(c)} > 0)" for c in _CLASS_IDS
    )
    return _safe_divide(_sum(map(class_metric, _CLASS_IDS)), n_present_classes)


def _name_if_never_predicted(c: int) -> str:
    return f"if({_support(c)} > 0 AND {_predicted_count(c)} = 0, '{CLASSES[c]}', NULL)"


_TOTAL_CASES = _sum(map(_support, _CLASS_IDS))
_ACCURACY = _safe_divide(_sum(_cell(c, c) for c in _CLASS_IDS), _TOTAL_CASES)
_METRICS = {
    "n_cases": _TOTAL_CASES,
    "accuracy": _ACCURACY,
    "majority_share": _safe_divide(
        f"greatest({', '.join(map(_support, _CLASS_IDS))})", _TOTAL_CASES
    ),
    "precision_macro": _macro_average(_precision),
    "recall_macro": _macro_average(_recall),
    "f1_macro": _macro_average(_f1),
    "f1_weighted": _safe_divide(
        _sum(f"{_support(c)} * {_f1(c)}" for c in _CLASS_IDS), _TOTAL_CASES
    ),
    "f1_micro": _ACCURACY,
    "ignored_classes": f"concat_ws(',', {', '.join(map(_name_if_never_predicted, _CLASS_IDS))})",
    **{f"recall_{CLASSES[c]}": _recall(c) for c in _CLASS_IDS},
}

HEADLINE_METRICS = ("accuracy", "precision_macro", "recall_macro", "f1_macro")
CLASS_RECALLS = tuple(f"recall_{name}" for name in CLASSES)
