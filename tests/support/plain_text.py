"""Character-by-character reference parsers for the text formats, used to verify the decoders."""

import math
import re
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TYPE_NAMES = {
    int: "bigint",
    float: "double",
    bool: "boolean",
    str: "string",
    list: "json",
}


def from_nanos(nanos: int) -> datetime:
    return EPOCH + timedelta(microseconds=nanos // 1000)


def to_nanos(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def format_key_value_pairs(pairs: dict) -> str:
    return ",".join(f"{name}={value}" for name, value in sorted(pairs.items()))


def widest_type(type_names: set[str]) -> str:
    if len(type_names) == 1:
        return min(type_names)
    return "double" if type_names == {"bigint", "double"} else "string"


def value_columns(value) -> dict:
    column_types = {
        "long_value": int,
        "double_value": float,
        "bool_value": bool,
        "string_value": str,
    }
    return {
        name: value if type(value) is column_type else None
        for name, column_type in column_types.items()
    }


class LineScanner:
    """Scan a line from left to right, raising ValueError on malformed input."""

    def __init__(self, text: str) -> None:
        self.rest = text

    def skip(self, literal: str) -> bool:
        matched = self.rest.startswith(literal)
        self.rest = self.rest.removeprefix(literal)
        return matched

    def expect(self, literal: str) -> None:
        if not self.skip(literal):
            raise ValueError(f"expected {literal}")

    def until(self, delimiters: str, escapes: dict[str, str] | None = None) -> str:
        token = ""
        while self.rest:
            escaped = (escapes or {}).get(self.rest[:2])
            if not escaped and self.rest[0] in delimiters:
                break
            token, self.rest = (
                token + (escaped or self.rest[0]),
                self.rest[2 if escaped else 1 :],
            )
        return token


def point(record: dict) -> dict | None:
    """Parse a line protocol record into measurement, tags, fields and ts_ns, or None if invalid."""
    if not record["raw_line"] or record["raw_line"].startswith("#"):
        return None
    scanner = LineScanner(record["raw_line"])
    try:
        measurement = _parse_name(scanner)
        tags = {}
        fields = {}
        while scanner.skip(","):
            tag = _parse_name(scanner)
            scanner.expect("=")
            tags[tag] = _parse_name(scanner)
        scanner.expect(" ")
        while not fields or scanner.skip(","):
            field = _parse_name(scanner)
            scanner.expect("=")
            fields[field] = _parse_field_value(scanner)
        ts_ns = to_nanos(record["received_at"])
        if scanner.rest:
            scanner.expect(" ")
            ts_ns = _parse_bigint(scanner.rest)
    except ValueError:
        return None
    return {
        **record,
        "measurement": measurement,
        "tags": tags,
        "fields": fields,
        "ts_ns": ts_ns,
    }


def points(records: list[dict]) -> list[dict]:
    return [parsed for parsed in map(point, records) if parsed]


def _parse_name(scanner: LineScanner) -> str:
    name = scanner.until(", =", {"\\,": ",", "\\ ": " ", "\\=": "="})
    if not name:
        raise ValueError("empty name")
    return name


def _parse_bigint(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError("no bigint")
    return int(text)


def _parse_field_value(scanner: LineScanner):
    if scanner.skip('"'):
        text = scanner.until('"', {'\\"': '"', "\\\\": "\\"})
        scanner.expect('"')
        return text
    token = scanner.until(", ")
    if token.lower() in ("t", "true", "f", "false"):
        return token.lower().startswith("t")
    if token.endswith(("i", "u")):
        return _parse_bigint(token[:-1])
    if not DECIMAL_PATTERN.fullmatch(token) or not math.isfinite(float(token)):
        raise ValueError("no number")
    return float(token)


def scraped_samples(scrapes: list[dict]) -> list[dict]:
    samples = []
    for scrape in scrapes:
        for line in (scrape["body"] or "").split("\n"):
            try:
                metric, labels, value, *timestamps = _parse_sample_line(
                    LineScanner(line)
                )
            except ValueError:
                continue
            target_labels = {"job": scrape["scrape_job"], "instance": scrape["sender"]}
            labels = {
                f"exported_{k}" if k in target_labels else k: v
                for k, v in labels.items()
            } | target_labels
            samples.append(
                {
                    "request_id": scrape["request_id"],
                    "metric": metric,
                    "label_text": format_key_value_pairs(
                        {k: v for k, v in labels.items() if v}
                    ),
                    "ts": (
                        from_nanos(timestamps[0] * 10**6)
                        if timestamps
                        else scrape["received_at"]
                    ),
                    "val": value,
                }
            )
    return samples


def _parse_sample_line(scanner: LineScanner) -> tuple:
    metric, labels = scanner.until("{ "), {}
    if scanner.skip("{"):
        while not scanner.skip("}"):
            name = scanner.until("=")
            scanner.expect('="')
            labels[name] = scanner.until('"\\', {'\\"': '"', "\\\\": "\\", "\\n": "\n"})
            scanner.expect('"')
            if not scanner.rest.startswith("}"):
                scanner.expect(",")
    scanner.expect(" ")
    raw_value, *timestamps = [token for token in scanner.rest.split(" ") if token]
    is_number = DECIMAL_PATTERN.fullmatch(raw_value) or raw_value in (
        "NaN",
        "+Inf",
        "-Inf",
    )
    has_valid_names = all(
        n.isascii() and n.isidentifier() for n in [metric.replace(":", "_"), *labels]
    )
    if (
        not is_number
        or not has_valid_names
        or len(timestamps) > 1
        or scanner.rest.endswith(" ")
    ):
        raise ValueError("no sample")
    return metric, labels, float(raw_value), *map(_parse_bigint, timestamps)
