"""Tests for streaming jobs across micro-batches, stops and restarts, using synthetic records."""

import gzip
import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, collect_values
from tests.support.plain_text import to_nanos
from tests.support.rows import at, pushed, topic
from tests.support.strokes import reference_key_hits, random_keystrokes
from tidegauge.jobs import events, traces, web_logs
from tidegauge.sources.landed import KEY_EVENTS, PUSH_BODIES, TOPIC_RECORDS
from tidegauge.streaming.runner import Pace

COMMON_LOG_LINE = (
    '10.1.1.1 - ada [09/Mar/2025:12:00:07 +0000] "GET /query/x HTTP/1.1" 200 512'
)
COMBINED_LOG_LINE = f'{COMMON_LOG_LINE} "-" "Client/1 (Plan 9; arm)"'


def make_trace_export(service, *spans):
    resource = {
        "attributes": [{"key": "service.name", "value": {"stringValue": service}}]
    }
    return json.dumps(
        {"resourceSpans": [{"resource": resource, "scopeSpans": [{"spans": spans}]}]}
    )


def make_model_call_span(start, code=1, **tokens):
    values = {
        "gen_ai.system": {"stringValue": "s"},
        "gen_ai.request.model": {"stringValue": "m"},
    }
    values |= {
        f"gen_ai.usage.{name}": {"intValue": count} for name, count in tokens.items()
    }
    return {
        "traceId": "t",
        "spanId": "s",
        "name": "chat",
        "startTimeUnixNano": to_nanos(start),
        "endTimeUnixNano": to_nanos(start) + 500,
        "status": {"code": code},
        "attributes": [{"key": key, "value": value} for key, value in values.items()],
    }


def test_second_stream_to_same_table_is_not_treated_as_replay(site):
    site.land(
        TOPIC_RECORDS,
        topic("site_access", [COMBINED_LOG_LINE])
        + topic("other", [COMBINED_LOG_LINE], 2),
    )
    site.stream(web_logs.stream_access_logs)
    second_query = site.load(
        web_logs.stream_access_logs, checkpoint=site.root / "other", topic="other"
    )
    second_query.awaitTermination()
    assert sorted(collect_values(site.read("access_logs"), "record_id")) == [1, 2]


def test_stop_on_bad_line_fails_query_on_malformed_input(site):
    site.land(TOPIC_RECORDS, topic("site_access", [COMBINED_LOG_LINE, "junk"]))
    with pytest.raises(StreamingQueryException, match="record 2 is rejected"):
        site.stream(web_logs.stream_access_logs, stop_on_bad_line=True)
    assert site.read("access_logs").count() == 0


def test_new_log_files_are_ingested_exactly_once(site):
    site.source.mkdir()
    (site.source / "access.log.1").write_text(
        f"{COMBINED_LOG_LINE}\n{COMBINED_LOG_LINE}\n{COMMON_LOG_LINE}\n"
    )
    site.stream(web_logs.stream_proxy_log_files)
    (site.source / "access.log.2.gz").write_bytes(
        gzip.compress(COMBINED_LOG_LINE.encode())
    )
    site.stream(web_logs.stream_proxy_log_files)
    assert collect_values(site.read("proxy_logs"), "trace_id") == ["x"] * 3
    [source_id] = collect_values(site.read("proxy_logs_rejects"), "source_id")
    assert source_id.endswith("access.log.1")


def test_keystrokes_within_allowed_lateness_are_reordered(site):
    keystrokes = random_keystrokes(150)
    site.land(KEY_EVENTS, keystrokes[0::2])
    site.stream(events.stream_key_hits)
    assert_same_rows(site.read("key_hits"), reference_key_hits(keystrokes[0::2]))
    site.land(KEY_EVENTS, keystrokes[1::2] + keystrokes[:10])
    site.stream(events.stream_key_hits)
    assert_same_rows(site.read("key_hits"), reference_key_hits(keystrokes))
    assert site.read("key_hits_rejects").count() == 0


def test_keystrokes_beyond_allowed_lateness_are_quarantined_without_failing_stream(
    site,
):
    keystrokes = random_keystrokes(150)
    late = keystrokes[20:24]
    on_time = keystrokes[:20] + keystrokes[24:]
    for batch in (on_time[:50], on_time[50:100], on_time[100:] + late):
        site.land(KEY_EVENTS, batch)
        site.stream(events.stream_key_hits, reorder_for="1ms")
    assert_same_rows(site.read("key_hits"), reference_key_hits(on_time))
    rejected_ids = collect_values(site.read("key_hits_rejects"), "source_id")
    assert sorted(map(int, rejected_ids)) == [
        keystroke["stroke_id"] for keystroke in late
    ]
    assert site.read("key_hits_recent").count() == len(on_time[100:])


def test_game_events_keep_latest_request_regardless_of_arrival_order(site):
    def make_payload(*scores):
        return json.dumps(
            [{"player_id": "p", "timestamp_ms": 5, "score": s} for s in scores]
        )

    site.land(PUSH_BODIES, pushed("game", [make_payload(3, 4)], first_id=9))
    site.stream(events.stream_game_events)
    site.land(
        PUSH_BODIES, pushed("game", [make_payload(1), make_payload(2, "lots"), "[]"])
    )
    site.stream(events.stream_game_events)
    assert collect_values(site.read("game_events"), "score") == [4]
    receipts_df = site.read("game_events_receipts").orderBy("request_id")
    assert collect_values(receipts_df, "accepted") == [1, 0, 0, 2]
    reasons = collect_values(site.read("game_events_rejects"), "reason")
    assert sorted(reasons) == ["score has the wrong type", "the batch is empty"]


def test_services_and_operations_are_deduplicated_across_batches(site):
    for request_id, service in enumerate("aab"):
        export = make_trace_export(service, make_model_call_span(at()))
        site.land(PUSH_BODIES, pushed("otlp_traces", [export], request_id))
    site.stream(traces.stream_otlp_traces, pace=Pace(max_files=2))
    assert site.read("spans").count() == 3
    assert sorted(collect_values(site.read("spans_services"), "service_name")) == [
        "a",
        "b",
    ]
    assert collect_values(site.read("spans_operations"), "span_name") == [
        "chat",
        "chat",
    ]
