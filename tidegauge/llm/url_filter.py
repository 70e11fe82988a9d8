"""URL filtering with allow/block rules and a block list, using native Spark expressions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named, with_column_computed_once
from tidegauge.llm.bloom import BlockedBloomFilter
from tidegauge.llm.frames import unwrap_rows, wrap_rows
from tidegauge.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, like ``example.net/en/``."""
        return self.host.lower() + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        in_domain = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return in_domain & path.startswith(self.path)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    path = F.rtrim(extract_path(url), F.lit("/"))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    url: str = "url",
    block_list_url: str = "url",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to each page.

    The longest matching rule applies, with ties going to the first. If none matches, a page is
    blocked when its canonical URL matches that of a ``block_list`` entry. The list can be any size:
    only a Bloom filter of at most ``max_filter_bytes`` is broadcast. Pages that it rules out are
    never shuffled, and an exact hash join removes false positives from the rest.

    Null URLs and URLs without ``://`` have an empty host and path, are never listed and are
    allowed. Such block list entries are ignored, and the list is deduplicated. Each page row
    produces exactly one output row. Other columns pass through unless their names collide with the
    added columns. URLs are never truncated, and either input may be empty.
    """
    canonical = F.col("canonical_url")
    blocked_urls = block_list.select(
        canonical_url(named(block_list_url)).alias("canonical_url")
    )
    blocked_urls = materialize(blocked_urls.distinct(), "block-list").dropna()
    bloom = BlockedBloomFilter.build(
        blocked_urls, F.xxhash64(canonical), max_bytes=max_filter_bytes
    )

    wrapped = wrap_rows(pages, url=named(url))
    wrapped = with_column_computed_once(
        wrapped, "canonical_url", canonical_url(F.col("url"))
    )
    wrapped = with_column_computed_once(wrapped, "key", F.xxhash64(canonical))
    probed = bloom.probe(wrapped, F.col("key"), "possible")
    bloom_negatives = probed.filter(~F.col("possible"))
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined_candidates = probed.filter("possible").join(lookup, "canonical_url", "left")

    url_parts = {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    combined = bloom_negatives.unionByName(
        joined_candidates, allowMissingColumns=True
    ).withColumns(url_parts)
    is_listed = F.col("listed").isNotNull()
    return unwrap_rows(
        combined.withColumn(
            "rule", _match_longest_rule(rules, F.col("host"), F.col("path"))
        ),
        host=F.col("host"),
        path=F.col("path"),
        canonical_url=canonical,
        listed=is_listed,
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    cases = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))
