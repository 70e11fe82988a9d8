from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.llm import made_up
from tests.support.compare import assert_same_rows, collect_values
from tidegauge.llm import queries
from tidegauge.llm.bloom import BlockedBloomFilter
from tidegauge.llm.url_filter import ALLOW, BLOCK, Rule, canonical_url, classify_urls


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return made_up.with_conflicting_columns(df)


def plain(url: str) -> tuple:
    parts = urlsplit(url)
    query_params = [
        x for x in parts.query.split("&") if x and not x.startswith(("utm_", "ref="))
    ]
    return (
        parts.hostname.removeprefix("www."),
        parts.path.rstrip("/"),
        "&".join(sorted(query_params)),
    )


def test_url_variants_share_a_canonical_url(spark):
    cases = {
        "HTTP://me@WWW.Shop.Example.:80/A/?utm_source=x&b=2&a=1&ref=y#t": "shop.example/A?a=1&b=2",
        "https://shop.example/A?a=1&&b=2": "shop.example/A?a=1&b=2",
        "https://shop.example:8080?refund=1": "shop.example:8080?refund=1",
        "https://shop.example/#a?b": "shop.example",
        "file:///etc": None,
        "shop.example/A": None,
        None: None,
    }
    assert collect_values(pages(spark, cases), canonical_url(F.col("url"))) == list(
        cases.values()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000), F.col("id"))
    candidates_df = bloom.probe(spark.range(120_000), F.col("id"), "possible").filter(
        "possible"
    )
    is_member = collect_values(candidates_df, F.col("id") < 20_000)
    assert is_member.count(True) == 20_000
    assert 0 < is_member.count(False) < 300


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"https://site{number % 7}.example/{number}" for number in range(3000)]
    blocklist_df = pages(
        spark, [f"{url}/#top" for url in urls[::3]] * 2 + [None, "junk"]
    )
    classified_df = classify_urls(
        pages(spark, urls + [urls[0]] * 1500), blocklist_df, max_filter_bytes=64
    )
    blocked = {
        key
        for key, row in made_up.collect_by_key(classified_df, "page_id").items()
        if row["listed"]
    }
    assert blocked == {*range(0, 3000, 3), *range(3000, 4500)}
    assert classified_df.count() == 4500


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(ALLOW, "NET")]
    long_path = "/" + "x" * 100_000
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?to=http://b.net/": ("example.net", "", None, ALLOW),
        "http://É.planet/": ("É.planet", "/", None, ALLOW),
        f"http://listed.example{long_path}": ("listed.example", long_path, None, BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = [
        "https://a.example.net/en/x?q",
        f"https://www.listed.example{long_path}",
        "",
        None,
    ]
    rows = classify_urls(pages(spark, cases), pages(spark, blocklist), rules).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert [row.key for row in rows] == ["key"] * len(cases)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = pages(spark, ["http://a.example/"])
    empty_df = pages(spark, [])
    assert collect_values(classify_urls(pages_df, empty_df), "verdict") == [ALLOW]
    assert classify_urls(empty_df, pages_df).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "net")


def test_non_canonical_blocklist_blocks_only_listed_pages_despite_false_positives(
    spark, data_dir, sql
):
    urls_by_id = {
        row["page_id"]: plain(row["url"])
        for row in sql("FROM pages WHERE url LIKE '%://%'")
    }
    blocklist = {
        *list(urls_by_id.values())[::7],
        *((f"{n}.test", "/", "") for n in range(3000)),
    }
    blocklist_df = pages(
        spark,
        [f"HTTP://WWW.{x.upper()}:80{y}/?utm_x=1&{z}#top" for x, y, z in blocklist],
    )
    pages_df = queries.read_table(spark, data_dir, "pages")
    result = made_up.collect_by_key(
        classify_urls(pages_df, blocklist_df, max_filter_bytes=1024), "page_id"
    )
    blocked = {key for key, row in result.items() if row["verdict"] == BLOCK}
    assert blocked == {key for key, page in urls_by_id.items() if page in blocklist}
    assert {urls_by_id[key][0] for key in blocked} & {
        urls_by_id[key][0] for key in urls_by_id.keys() - blocked
    }

    key = F.xxhash64(canonical_url(F.col("url")))
    bloom = BlockedBloomFilter.build(blocklist_df.select("url"), key, max_bytes=1024)
    assert bloom.probe(pages_df, key, "possible").filter("possible").count() > 2 * len(
        blocked
    )


def test_query_matches_python_reference(spark, data_dir, sql):
    rows = sql("SELECT page_id, coalesce(url, '') AS url FROM pages")
    blocklist_urls = [row["url"] for row in rows[::5] if "://" in row["url"]]
    blocklist = set(map(plain, blocklist_urls))
    expected = []
    verdicts = {
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
        "net/": BLOCK,
    }
    for row in rows:
        parts = urlsplit(row["url"] if "://" in row["url"] else "")
        labels = parts.netloc.lower().split(".")
        suffixes = [".".join(labels[n:]) + parts.path for n in range(len(labels))]
        rule = next(
            (name for name in verdicts if any(x.startswith(name) for x in suffixes)),
            None,
        )
        is_listed = parts.netloc and plain(row["url"]) in blocklist
        verdict = verdicts.get(rule, BLOCK if is_listed else ALLOW)
        url_fields = {"host": parts.netloc.lower(), "path": parts.path}
        expected.append(
            {"page_id": row["page_id"], **url_fields, "rule": rule, "verdict": verdict}
        )
    assert {row["verdict"] for row in expected if row["rule"] is None} == {ALLOW, BLOCK}
    pages_df = queries.read_table(spark, data_dir, "pages")
    assert_same_rows(
        queries.classify_pages(pages_df, pages(spark, blocklist_urls)), expected
    )
