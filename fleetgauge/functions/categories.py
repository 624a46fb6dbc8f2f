"""Normalize category labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column


def recode(
    label: ColumnOrName, mapping: Mapping, default: Column | str | None = None
) -> Column:
    """Map labels by exact match. Unmapped and null labels become ``default``."""
    # Unlike a CASE WHEN chain, a map lookup evaluates the label expression only once.
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, label), F.lit(default))


def rename_labels(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Rename the labels in ``mapping`` and leave the others unchanged."""
    return recode(label, mapping, default=as_column(label))


def collapse_to_other(
    label: ColumnOrName, allowed_labels: Sequence[str], other: str
) -> Column:
    """Replace null and any label not in ``allowed_labels`` with ``other``."""
    label = as_column(label)
    return F.when(label.isin(*allowed_labels), label).otherwise(other)


def extract_or_keep(label: ColumnOrName, pattern: str) -> Column:
    """Extract the first match of ``pattern``, falling back to the original label."""
    return F.coalesce(F.regexp_substr(label, F.lit(pattern)), label)


def label_to_ordinal(label: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the label's 1-based position in ``levels``, or null if it is not listed."""
    position = F.array_position(F.lit(list(levels)), as_column(label))
    return F.nullifzero(position).cast("int")


def ordinal_to_label(place: ColumnOrName, levels: Sequence[str]) -> Column:
    """Invert :func:`label_to_ordinal`, returning null if the position is out of range."""
    return F.get(F.lit(list(levels)), as_column(place) - 1)
