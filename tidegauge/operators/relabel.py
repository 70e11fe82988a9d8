"""Relabeling rules that a collector applies to telemetry in transit. None requires a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.cells import STRING, cell
from tidegauge.functions.labels import label_or_empty
from tidegauge.functions.text import matches_fully


@dataclass(frozen=True)
class DropRule:
    """Drops series whose ``labels`` values, joined by ``;``, fully match ``pattern``."""

    labels: Sequence[str]
    pattern: str

    def apply(self, samples: DataFrame) -> DataFrame:
        """Return the samples that do not match the rule."""
        joined = F.concat_ws(";", *[label_or_empty(name) for name in self.labels])
        return samples.filter(~matches_fully(joined, self.pattern))


@dataclass(frozen=True)
class RenameRule:
    """Renames metrics that fully match ``pattern``; ``$1`` refers to the first capture group."""

    pattern: str
    replacement: str

    def apply(self, samples: DataFrame) -> DataFrame:
        """Return the samples with matching metrics renamed."""
        anchored = rf"(?s)\A(?:{self.pattern})\z"
        return samples.withColumn(
            "metric", F.regexp_replace("metric", anchored, self.replacement)
        )


def insert_attributes(attributes: Column, values: Mapping[str, str | Column]) -> Column:
    """Add string attributes to a map of cells, skipping existing keys and null values."""
    if not values:
        return attributes
    candidates = F.map_from_arrays(
        F.array(*map(F.lit, values)),
        F.array(*[cell(STRING, F.lit(v)) for v in values.values()]),
    )
    new_attributes = F.map_filter(
        candidates,
        lambda k, v: v["text"].isNotNull() & ~F.map_contains_key(attributes, k),
    )
    return F.map_concat(attributes, new_attributes)
