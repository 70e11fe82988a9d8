"""Tests for batch job reruns and schema evolution, using synthetic records."""

import json
from itertools import permutations

import pytest

from tests.support.compare import collect_rows, collect_values
from tests.support.rows import at, pushed, topic
from tidegauge.jobs import traces, web_logs
from tidegauge.reports import storage
from tidegauge.reports.metrics import select_series
from tidegauge.sources.landed import PUSH_BODIES, TOPIC_RECORDS


def test_retry_with_same_load_id_is_idempotent(site):
    site.land(
        TOPIC_RECORDS,
        topic("app_server", ['{"timestamp": "2025-03-09 12:00:00"}', "{"]),
    )
    for load_id in ("monday", "monday", "tuesday"):
        site.load(web_logs.load_server_logs, load_id=load_id)
    assert (
        site.read("server_logs").count()
        == site.read("server_logs_rejects").count()
        == 2
    )


def make_span_request(request_id, day, values):
    attributes = [{"key": key, "value": value} for key, value in values.items()]
    span = {
        "traceId": "t",
        "spanId": "s",
        "startTimeUnixNano": request_id,
        "attributes": attributes,
    }
    export = json.dumps({"resourceSpans": [{"scopeSpans": [{"spans": [span]}]}]})
    return pushed("otlp_traces", [export], request_id)[0] | {
        "received_at": at(days=day)
    }


def test_type_widening_preserves_value_strings_in_any_order(site):
    values = [{"intValue": 2**53 + 1}, {"doubleValue": 0.5}, {"stringValue": "late"}]
    orderings = {
        f"order{i}": ordering for i, ordering in enumerate(permutations(values))
    }
    for day in range(3):
        site.land(
            PUSH_BODIES,
            [make_span_request(day, day, {k: x[day] for k, x in orderings.items()})],
        )
        site.load(traces.append_evolving_spans)
    spans = collect_rows(site.read("wide_spans").orderBy("ts_ns"))
    for key, ordering in orderings.items():
        expected = [
            str(value) for typed_value in ordering for value in typed_value.values()
        ]
        assert [span[f"span_attributes.{key}"] for span in spans] == expected


def test_incremental_load_skips_processed_files_and_does_not_restore_expired_spans(
    site,
):
    site.land(PUSH_BODIES, [make_span_request(1, 0, {})])
    site.load(traces.append_evolving_spans)
    site.tables.table("wide_spans").expire(at(), "1d")
    for path in site.source.iterdir():
        path.write_bytes(b"corrupted on purpose")
    site.land(PUSH_BODIES, [make_span_request(2, 0, {})])
    site.load(traces.append_evolving_spans)
    assert collect_values(site.read("wide_spans"), "request_id") == [2]


def test_span_attribute_type_change_preserves_values(site):
    def land_day(day, **values):
        site.land(PUSH_BODIES, [make_span_request(day, day, values)])

    land_day(0)
    land_day(1, code={"intValue": 2**53 + 1})
    site.load(traces.append_evolving_spans)
    land_day(2, code={"doubleValue": 0.5}, Code={"boolValue": True})
    land_day(3, code={"stringValue": "late"})
    site.load(traces.append_evolving_spans)
    codes = collect_values(
        site.read("wide_spans").orderBy("ts_ns"), "`span_attributes.code`"
    )
    assert codes == [None, str(2**53 + 1), "0.5", "late"]
    completeness_df = storage.column_completeness(
        site.tables.table("wide_spans"), traces.SPAN_ATTRIBUTES
    )
    assert sorted(map(tuple, completeness_df.collect())) == [
        ("span_attributes.Code", "boolean", at(days=2).date(), 1, 3),
        ("span_attributes.code", "string", at(days=1).date(), 3, 1),
    ]


def count_spark_jobs(spark, action) -> int:
    def get_latest_job_id() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1)

    baseline_job_id = get_latest_job_id()
    action()
    return get_latest_job_id() - baseline_job_id


def test_spark_job_count_does_not_grow_with_index_count(site):
    document = {
        "message": 'a - - [09/Mar/2025:12:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "C"'
    }
    bodies = [
        f'{{"index": {{"_index": "i{n}"}}}}\n{json.dumps(document)}' for n in range(60)
    ]
    site.land(PUSH_BODIES, pushed("bulk", bodies, first_id=0))
    assert (
        count_spark_jobs(site.spark, lambda: site.load(web_logs.load_bulk_requests))
        < 10
    )
    assert collect_values(
        site.tables.table("indexes").read(first_tag="i7"), "request_id"
    ) == [7]
