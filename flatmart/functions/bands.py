"""Expressions for bucketing values into labelled bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when


def band_by_values(
    value: Column,
    bands: Mapping[str, Sequence],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Return the label of the first band containing the value, or `default` if none matches."""
    label_expr = when(value.isNull(), null_label)
    for label, band_values in bands.items():
        label_expr = label_expr.when(value.isin(list(band_values)), label)
    return label_expr.otherwise(default)


def band_by_edges(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the range containing the value. Lower bounds are inclusive."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("Bands need ascending edges and one more label than edges")
    label_expr = when(value.isNull(), null_label)
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value < edge, label)
    return label_expr.otherwise(labels[-1])
