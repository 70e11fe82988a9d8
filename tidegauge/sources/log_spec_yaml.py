"""Load log specs from YAML: a list of ``processors`` and a ``transform`` list of output columns.

See ``tidegauge/plans/access_lines.yaml`` for an example. Specify fields as either ``field: a``
or ``fields: [a, b]``. In ``transform``, the form ``a, b`` renames ``a`` to ``b``.
"""

from collections.abc import Iterator

from tidegauge.sources import log_spec
from tidegauge.sources.log_spec import LogSpec, OutputColumn, Step
from tidegauge.tables.spec import FIELD, TAG, TIMESTAMP

try:
    import yaml
except ImportError:
    yaml = None

# Maps each processor name to its step class and required config key.
_PROCESSORS = {
    "dissect": (log_spec.Dissect, "patterns"),
    "regex": (log_spec.Regex, "patterns"),
    "date": (log_spec.Date, "formats"),
    "epoch": (log_spec.Epoch, "resolution"),
    "json": (log_spec.JsonFields, "members"),
}
_UNITS = {"second": "s", "millisecond": "ms", "microsecond": "us", "nanosecond": "ns"}
_TIME_TYPES = ("time", "timestamp", "epoch")

# Maps each ``index`` value to a column role. ``fulltext`` is a field included in full-text search.
_ROLES = {
    None: FIELD,
    "fulltext": FIELD,
    "tag": TAG,
    "time": TIMESTAMP,
    "timestamp": TIMESTAMP,
}


def log_spec_from_yaml(text: str) -> LogSpec:
    """Parse a log spec from a YAML string."""
    if yaml is None:
        raise RuntimeError("reading a log spec from YAML needs the package PyYAML")
    return log_spec_from_dict(yaml.safe_load(text))


def log_spec_from_dict(document: dict) -> LogSpec:
    """Build a log spec from a dict. Raises ``ValueError`` for an invalid or unsupported config."""
    if not isinstance(document, dict) or not document.get("transform"):
        raise ValueError("a log spec needs a transform list")
    steps = [
        step
        for processor in document.get("processors") or []
        for processor_name, config in processor.items()
        for step in _parse_steps(processor_name, config)
    ]
    return LogSpec(
        steps,
        [output for rule in document["transform"] for output in _parse_outputs(rule)],
    )


def _get_fields(config: dict) -> list[str]:
    if "field" not in config and not config.get("fields"):
        raise ValueError(f"no field is named in {config}")
    return config.get("fields") or [config["field"]]


def _parse_steps(processor_name: str, config: dict) -> Iterator[Step]:
    if processor_name not in _PROCESSORS:
        raise ValueError(
            f"unknown processor {processor_name!r}; known are {', '.join(_PROCESSORS)}"
        )
    step_class, required_key = _PROCESSORS[processor_name]
    if required_key not in config:
        raise ValueError(f"the processor {processor_name} needs {required_key}")
    setting = config[required_key]
    if processor_name == "epoch":
        setting = _UNITS.get(setting, setting)
    flags = (
        ["ignore_missing", "must_match"]
        if processor_name == "regex"
        else ["ignore_missing"]
    )
    for field in _get_fields(config):
        yield step_class(field, setting, *[bool(config.get(flag)) for flag in flags])


def _parse_outputs(rule: dict) -> Iterator[OutputColumn]:
    if (index := rule.get("index")) not in _ROLES:
        raise ValueError(f"unknown index {index!r}")
    type_name = rule.get("type", "string").split(",")[0].strip()
    stored_type = "timestamp" if type_name in _TIME_TYPES else type_name
    for field in _get_fields(rule):
        source, _, name = (part.strip() for part in field.partition(","))
        yield OutputColumn(
            name or source, stored_type, _ROLES[index], source, index == "fulltext"
        )
