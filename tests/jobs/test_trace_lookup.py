"""Tests for looking up stored traces by ID, using synthetic spans."""

from pathlib import Path

import duckdb
import pytest

from tests.jobs.test_streams import make_model_call_span, make_trace_export
from tests.support.compare import collect_values
from tests.support.rows import at, make_df, pushed
from tidegauge.jobs import traces
from tidegauge.sources.landed import LOG_RECORDS, PUSH_BODIES, SPANS


def store(site, spans, logs=(), **settings):
    def make_trace_df(dataset, trace_days):
        return make_df(
            site.spark,
            dataset,
            [{"trace_id": x, "ts": at(days=day)} for x, day in trace_days],
        )

    destination = site.tables.path
    logs = make_trace_df(LOG_RECORDS, logs) if logs else None
    traces.store_traces(
        site.spark, make_trace_df(SPANS, spans), destination, logs, **settings
    )


def collect_trace_timeline(site, *trace_ids):
    timeline_df = traces.open_traces(site.spark, site.tables.path, trace_ids)
    return sorted(
        timeline_df.selectExpr(
            "trace_id", "kind", "offset_us div 86400000000"
        ).collect()
    )


def test_parquet_bloom_filter_excludes_absent_trace_ids(site):
    store(site, [(f"{n:032x}", 0) for n in range(0, 4000, 2)])
    [path] = Path(site.tables.table("spans").path).rglob("*.parquet")
    probe_sql = (
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'trace_id', ?)"
    )
    excluded = [
        duckdb.execute(probe_sql, [str(path), f"{n:032x}"]).fetchone()[0]
        for n in range(40)
    ]
    assert not any(excluded[0::2]) and sum(excluded[1::2]) >= 18


def test_streamed_spans_can_be_indexed_for_waterfall_lookup(site):
    export = make_trace_export(
        "api", make_model_call_span(at()), make_model_call_span(at(days=3))
    )
    site.land(PUSH_BODIES, pushed("otlp_traces", [export]))
    site.stream(traces.stream_otlp_traces, index_traces=True)
    waterfall_df = traces.open_waterfall(site.spark, site.tables.path, "t")
    assert collect_values(waterfall_df, "service_name") == ["api", "api"]
