"""Functions for building and querying label sets.

A label set is an ``array<struct<label_name, label_value>>`` sorted by name. Unlike a map, it can
be used as a grouping, sort or partition key, and two label sets for the same series compare equal
regardless of input label order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, column, last_per_key
from tidegauge.functions.text import matches_fully

LABEL_SET_TYPE = "array<struct<label_name:string,label_value:string>>"


def label_pair(name: str | Column, value: str | Column) -> Column:
    """Build one label set entry. Plain strings are treated as literals."""
    return F.struct(F.lit(name).alias("label_name"), F.lit(value).alias("label_value"))


def label_pairs(labels: Mapping[str, str | Column]) -> Column:
    """Build an array of label entries from a mapping of names to values."""
    return F.array(*[label_pair(name, value) for name, value in labels.items()]).cast(
        LABEL_SET_TYPE
    )


def to_label_set(pairs: Column) -> Column:
    """Build a sorted label set, dropping nulls and keeping the last entry for each name."""
    non_null = F.filter(
        pairs, lambda p: p["label_name"].isNotNull() & p["label_value"].isNotNull()
    )
    return F.sort_array(last_per_key(non_null, "label_name"))


def drop_empty_labels(pairs: Column) -> Column:
    """Drop labels with empty values, which are equivalent to missing labels in metric series."""
    return F.filter(pairs, lambda pair: pair["label_value"] != "")


def label(name: str, labels: ColumnOrName = "label_set") -> Column:
    """Return a label's value, or null if it is missing."""
    pairs = column(labels)
    position = F.array_position(pairs["label_name"], name).cast("int")
    return F.get(pairs, position - 1)["label_value"]


def label_or_empty(name: str, labels: ColumnOrName = "label_set") -> Column:
    """Return a label's value, or ``''`` if it is missing."""
    return F.coalesce(label(name, labels), F.lit(""))


def keep_labels(names: list[str], labels: ColumnOrName = "label_set") -> Column:
    """Filter a label set to the given names."""
    return F.filter(column(labels), lambda pair: pair["label_name"].isin(names))


def label_text(labels: ColumnOrName = "label_set") -> Column:
    """Format a label set for display as comma-separated ``name=value`` pairs."""
    pairs = F.transform(
        column(labels),
        lambda pair: F.concat(pair["label_name"], F.lit("="), pair["label_value"]),
    )
    return F.array_join(pairs, ",")


@dataclass(frozen=True)
class Matcher:
    """A predicate on one label: ``=`` or ``!=``, or ``=~`` or ``!~`` for a fully anchored regex.

    A missing label is treated as ``''``.
    """

    name: str
    operator: str
    value: str

    def __post_init__(self) -> None:
        if self.operator not in ("=", "!=", "=~", "!~"):
            raise ValueError(f"unknown label operator {self.operator!r}")

    def holds(self, labels: ColumnOrName = "label_set") -> Column:
        """Check whether a label set satisfies the predicate."""
        actual = label_or_empty(self.name, labels)
        is_match = (
            matches_fully(actual, self.value)
            if "~" in self.operator
            else actual == self.value
        )
        return ~is_match if "!" in self.operator else is_match
