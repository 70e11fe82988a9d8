"""Declarative log parsing: field extraction steps followed by typed output columns.

A spec compiles to column expressions. Invalid rows are rejected with a reason prefixed by
the failing stage: ``pattern``, ``date`` or ``type``.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tidegauge.functions.columns import evaluate_once, named, with_column_computed_once
from tidegauge.functions.json_values import (
    as_boolean,
    as_number,
    as_string,
    is_present,
    parse_json,
)
from tidegauge.functions.numbers import is_finite, parse_decimal
from tidegauge.functions.text import capture_groups
from tidegauge.functions.times import from_epoch, parse_time, to_epoch
from tidegauge.sources.rejects import first_reason, reject
from tidegauge.tables.spec import FIELD, TAG, TIMESTAMP, TableSpec

FAILURE_COLUMN = "failure"

# Maps each integer type to its Spark storage type, minimum value and maximum value.
INTEGER_TYPES = {
    "int8": ("int", -(2**7), 2**7 - 1),
    "int16": ("int", -(2**15), 2**15 - 1),
    "int32": ("int", -(2**31), 2**31 - 1),
    "int64": ("long", -(2**63), 2**63 - 1),
    "uint8": ("int", 0, 2**8 - 1),
    "uint16": ("int", 0, 2**16 - 1),
    "uint31": ("int", 0, 2**31 - 1),
    "uint32": ("long", 0, 2**32 - 1),
    "uint64": ("long", 0, 2**63 - 1),
}
OTHER_TYPES = ("string", "float32", "float64", "boolean", "timestamp")

_JSON_TYPES = {"string": as_string, "number": as_number, "boolean": as_boolean}

_PLACEHOLDER_PATTERN = re.compile(r"%\{([^}]*)\}")

# Matches a regex token: an escape, a character class, or the start of a named or unnamed group.
_REGEX_TOKEN = re.compile(
    r"(?s)\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?P?<(?P<name>\w+)>|\(\??"
)


class StepResult(NamedTuple):
    """The output of a parsing step.

    ``values`` is a struct of the extracted fields. A null struct means the step failed, and
    ``failure`` gives the reason.
    """

    values: Column
    failure: str | Column


@dataclass(frozen=True)
class Dissect:
    """Splits text on the literals between ``%{name}`` placeholders, using the first matching pattern.

    Placeholders are non-greedy, and the pattern must match the whole input. ``%{}`` and
    ``%{?name}`` are matched but discarded.
    """

    field: str
    patterns: Sequence[str]
    ignore_missing: bool = False

    def run(self, value: Column, _: DataType) -> StepResult:
        """Extract one field per named placeholder."""
        placeholders = [
            name
            for pattern in self.patterns
            for name in _PLACEHOLDER_PATTERN.findall(pattern)
        ]
        field_names = [
            name
            for name in dict.fromkeys(placeholders)
            if name and not name.startswith("?")
        ]
        if not field_names or not all(map(_PLACEHOLDER_PATTERN.search, self.patterns)):
            raise ValueError(f"every pattern for {self.field} needs a slot")
        matches = [
            self._attempt(value.cast("string"), p, field_names) for p in self.patterns
        ]
        return StepResult(F.coalesce(*matches), f"pattern: {self.field} does not match")

    @staticmethod
    def _attempt(text: Column, pattern: str, field_names: list[str]) -> Column:
        parts = _PLACEHOLDER_PATTERN.split(pattern)
        literals = [re.escape(literal) for literal in parts[::2]]
        placeholders = parts[1::2]
        # Matching a literal's first occurrence is always correct, so use atomic groups to
        # prevent backtracking. Non-matching lines then fail in linear time.
        atomic_groups = "".join(f"(?>(.*?){literal})" for literal in literals[1:-1])
        groups = capture_groups(
            text, f"{literals[0]}{atomic_groups}(.*){literals[-1]}", len(placeholders)
        )

        def build_struct(captures: Column) -> Column:
            captures_by_name = {
                name: F.get(captures, i) for i, name in enumerate(placeholders)
            }
            values = [
                captures_by_name.get(name, F.lit(None).cast("string")).alias(name)
                for name in field_names
            ]
            return F.when(F.size(captures) > 0, F.struct(*values))

        return evaluate_once(groups, build_struct)


@dataclass(frozen=True)
class Regex:
    """Searches text and extracts each named group into ``<field>_<group>``.

    If no pattern matches, the fields are null, or the row is rejected when ``must_match`` is set.
    """

    field: str
    patterns: Sequence[str]
    ignore_missing: bool = False
    must_match: bool = False

    def run(self, value: Column, _: DataType) -> StepResult:
        """Extract one field per named group."""
        numbered_patterns = [_strip_group_names(pattern) for pattern in self.patterns]
        capture_exprs = [
            capture_groups(
                value.cast("string"),
                f".*?(?-s:{pattern}).*",
                max(group_indexes.values()),
            )
            for pattern, group_indexes in numbered_patterns
        ]

        def build_struct(captures: Column) -> Column:
            matches: dict[str, list[Column]] = {}
            for pattern_index, (_, group_indexes) in enumerate(numbered_patterns):
                for name, group_index in group_indexes.items():
                    matches.setdefault(name, []).append(
                        F.get(captures[pattern_index], group_index - 1)
                    )
            values = [
                F.coalesce(*x).alias(f"{self.field}_{name}")
                for name, x in matches.items()
            ]
            has_match = F.size(F.flatten(captures)) > 0
            return F.when(has_match | (not self.must_match), F.struct(*values))

        return StepResult(
            evaluate_once(F.array(*capture_exprs), build_struct),
            f"pattern: {self.field} does not match",
        )


@dataclass(frozen=True)
class Date:
    """Parses text with the first matching strftime format. Timestamps pass through unchanged."""

    field: str
    formats: Sequence[str]
    ignore_missing: bool = False

    def run(self, value: Column, data_type: DataType) -> StepResult:
        """Replace the field with the parsed timestamp."""
        if not isinstance(data_type, TimestampType):
            value = parse_time(value.cast("string"), self.formats)
        return _build_timestamp_result(self.field, value)


@dataclass(frozen=True)
class Epoch:
    """Converts an epoch value in ``unit`` to a timestamp. Timestamps are truncated to that unit."""

    field: str
    unit: str = "ms"
    ignore_missing: bool = False

    def run(self, value: Column, data_type: DataType) -> StepResult:
        """Replace the field with the converted timestamp."""
        is_timestamp = isinstance(data_type, TimestampType)
        epoch_value = (
            to_epoch(value, self.unit) if is_timestamp else _try_cast(value, "int64")
        )
        return _build_timestamp_result(self.field, from_epoch(epoch_value, self.unit))


@dataclass(frozen=True)
class JsonFields:
    """Parses text as a JSON object and extracts the keys listed in ``members``.

    Values are read as strings unless ``members`` maps each key to a type (``string``, ``number``
    or ``boolean``), which non-null values must then match.
    """

    field: str
    members: Sequence[str] | Mapping[str, str]
    ignore_missing: bool = False

    def run(self, value: Column, _: DataType) -> StepResult:
        """Extract one field per key in ``members``."""
        is_typed = isinstance(self.members, Mapping)
        field_type = VariantType() if is_typed else StringType()
        schema = StructType(
            [StructField(member, field_type) for member in self.members]
        )
        parsed = parse_json(value, schema.toDDL())
        parse_error = f"pattern: {self.field} is no JSON object"
        if not is_typed:
            return StepResult(parsed, parse_error)
        type_error = f"type: a member of {self.field} has the wrong type"
        return StepResult(
            evaluate_once(parsed, self._typed),
            F.nvl2(parsed, F.lit(type_error), F.lit(parse_error)),
        )

    def _typed(self, parsed: Column) -> Column:
        if unknown_types := set(self.members.values()) - set(_JSON_TYPES):
            raise ValueError(
                f"members of {self.field} have the unknown types {sorted(unknown_types)}"
            )
        values = {
            name: _JSON_TYPES[type_name](parsed[name])
            for name, type_name in self.members.items()
        }
        is_valid = parsed.isNotNull()
        for name, value in values.items():
            is_valid &= value.isNotNull() | ~is_present(parsed[name])
        return F.when(
            is_valid, F.struct(*[value.alias(name) for name, value in values.items()])
        )


Step = Dissect | Regex | Date | Epoch | JsonFields


@dataclass(frozen=True)
class OutputColumn:
    """An output column's name, type, role and source field, which defaults to its name.

    ``fulltext`` includes the column in full-text searches of the stored table.
    """

    name: str
    type: str = "string"
    role: str = FIELD
    source: str | None = None
    fulltext: bool = False

    def __post_init__(self) -> None:
        if self.type not in (*INTEGER_TYPES, *OTHER_TYPES):
            raise ValueError(f"column {self.name} has the unknown type {self.type!r}")


@dataclass(frozen=True)
class LogSpec:
    """An ordered sequence of parsing steps and the output columns to select."""

    steps: Sequence[Step]
    outputs: Sequence[OutputColumn]

    def __post_init__(self) -> None:
        if [output.type for output in self.outputs if output.role == TIMESTAMP] != [
            "timestamp"
        ]:
            raise ValueError("exactly one column, a timestamp, must be the time index")

    @property
    def table_spec(self) -> TableSpec:
        """The spec of an append-only table for the parsed rows."""
        time_col = next(
            output.name for output in self.outputs if output.role == TIMESTAMP
        )
        tag_cols = tuple(output.name for output in self.outputs if output.role == TAG)
        fulltext_cols = tuple(output.name for output in self.outputs if output.fulltext)
        return TableSpec(time_col, tag_cols, fulltext=fulltext_cols)

    def over_json(self) -> "LogSpec":
        """Return a copy of this spec that first extracts its input fields from a JSON log line."""
        source_fields = [step.field for step in self.steps] + [
            o.source or o.name for o in self.outputs
        ]
        json_keys = [
            name for name in dict.fromkeys(source_fields) if name != "received_at"
        ]
        return LogSpec([JsonFields("message", json_keys), *self.steps], self.outputs)

    def parse(self, df: DataFrame) -> DataFrame:
        """Add a ``parsed`` struct of the outputs and a ``failure`` reason, null for valid rows.

        The input columns are available as fields to the first step.
        """
        input_cols = df.columns
        fields = {name: named(name) for name in input_cols}
        types = {field.name: field.dataType for field in df.schema}
        checks = []
        for index, step in enumerate(self.steps):
            value = fields.get(step.field, F.lit(None).cast("string"))
            result_col = f"_step_{index}"
            step_result = step.run(value, types.get(step.field, StringType()))
            df = with_column_computed_once(df, result_col, step_result.values)
            if not step.ignore_missing:
                checks.append((value.isNull(), f"pattern: {step.field} is missing"))
            checks.append(
                (value.isNotNull() & F.col(result_col).isNull(), step_result.failure)
            )
            for field in df.schema[result_col].dataType:
                fields[field.name], types[field.name] = (
                    F.col(result_col)[field.name],
                    field.dataType,
                )

        output_cols = []
        for output in self.outputs:
            source = output.source or output.name
            if source not in fields:
                raise ValueError(
                    f"no step sets the field {source!r} and the input lacks it"
                )
            if output.type == "timestamp" and not isinstance(
                types[source], TimestampType
            ):
                raise ValueError(
                    f"{source!r} needs a date or epoch step to become a timestamp"
                )
            cast_value = _try_cast(fields[source], output.type)
            is_required = (
                F.lit(True) if output.role == TIMESTAMP else fields[source].isNotNull()
            )
            if output.type != "string":
                checks.append(
                    (
                        is_required & cast_value.isNull(),
                        f"type: {source} is no {output.type}",
                    )
                )
            output_cols.append(
                cast_value.alias(output.name, metadata={"role": output.role})
            )
        parsed = F.struct(*output_cols).alias("parsed")
        return df.select(
            *map(named, input_cols), parsed, first_reason(*checks).alias(FAILURE_COLUMN)
        )

    def parse_records(self, records_df: DataFrame) -> DataFrame:
        """Parse topic records, exposing ``raw_line`` as ``message`` and ``received_at`` as ``timestamp``."""
        envelope = {"message": F.col("raw_line"), "timestamp": F.col("received_at")}
        return self.parse(records_df.withColumns(envelope))

    @staticmethod
    def outputs_of(parsed_df: DataFrame) -> DataFrame:
        """Select ``record_id``, the output columns and ``reject`` from parsed topic records."""
        reject_col = reject(F.col(FAILURE_COLUMN), "record_id", "raw_line")
        return parsed_df.select("record_id", "parsed.*", reject_col)

    def decode(self, records_df: DataFrame) -> DataFrame:
        """Decode topic records using this spec."""
        return self.outputs_of(self.parse_records(records_df))


def _build_timestamp_result(field: str, timestamp: Column) -> StepResult:
    values = evaluate_once(
        timestamp, lambda ts: F.when(ts.isNotNull(), F.struct(ts.alias(field)))
    )
    return StepResult(values, f"date: {field} is no real time")


def _try_cast(value: Column, type_name: str) -> Column:
    """Cast a value to the given type, returning null if it is invalid or out of range."""
    if type_name == "timestamp":
        return value
    text = value.cast("string")
    if type_name == "float64":
        return parse_decimal(text)
    if type_name == "float32":
        return evaluate_once(
            parse_decimal(text).cast("float"), lambda x: F.when(is_finite(x), x)
        )
    if type_name not in INTEGER_TYPES:
        return text.try_cast(type_name)
    spark_type, min_value, max_value = INTEGER_TYPES[type_name]
    number = text.try_cast(spark_type)
    is_integer = text.rlike(r"\A-?[0-9]+\z" if min_value else r"\A[0-9]+\z")
    return F.when(is_integer & number.between(min_value, max_value), number)


def _strip_group_names(pattern: str) -> tuple[str, dict[str, int]]:
    """Strip group names and map them to group indexes, since Java forbids underscores in the names."""
    capturing_groups = [
        t for t in _REGEX_TOKEN.finditer(pattern) if t["name"] or t[0] == "("
    ]
    group_indexes = {
        token["name"]: i
        for i, token in enumerate(capturing_groups, start=1)
        if token["name"]
    }
    if not group_indexes:
        raise ValueError(f"the pattern {pattern!r} has no named group")
    return (
        _REGEX_TOKEN.sub(lambda token: "(" if token["name"] else token[0], pattern),
        group_indexes,
    )
