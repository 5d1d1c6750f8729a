"""String expression helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_if_empty(text: Column, fallback: Column | str) -> Column:
    """Replace null or empty strings with ``fallback``."""
    return F.when(text != "", text).otherwise(fallback)


def map_label(
    label: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a label by exact match in a small mapping, using ``default`` if null or unmatched."""
    (first_key, first_value), *remaining = mapping.items()
    result = F.when(label == first_key, first_value)
    for key, value in remaining:
        result = result.when(label == key, value)
    return result.otherwise(default)
