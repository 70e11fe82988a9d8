"""Tests that panels work on any table written by an ingest job, using synthetic records."""

import json

import pytest

from tests.support.compare import collect_values
from tests.support.rows import at, topic
from tidegauge.jobs import panels, web_logs
from tidegauge.reports.metrics import counter_rates
from tidegauge.sources.access_logs import SERVER_LOG
from tidegauge.sources.landed import TOPIC_RECORDS


def test_search_logs_uses_fulltext_columns_from_spec(site):
    records = [
        {"timestamp": "2025-03-09 12:00:00", "trace_id": x}
        for x in ("amber-1", "ambers")
    ]
    site.land(TOPIC_RECORDS, topic("app_server", list(map(json.dumps, records))))
    site.load(web_logs.load_parsed_logs, spec=SERVER_LOG)
    assert collect_values(site.tables.describe().filter("fulltext"), "column_name") == [
        "trace_id"
    ]
    matches_df = panels.search_logs(site.tables.table("parsed_logs"), "amber")
    assert collect_values(matches_df, "trace_id") == ["amber-1"]
