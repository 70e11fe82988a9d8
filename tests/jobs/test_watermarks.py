"""Tests for closing windows on the event-time watermark, using synthetic writes."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from tests.support.rows import at
from tidegauge.jobs.rollups import start_game_flow
from tidegauge.sources.landed import GAME_EVENTS

WINDOW_RETENTION = timedelta(minutes=11)


def write(write_id, ts, event_type="iap_purchase", amount=1.0):
    return {
        "write_id": write_id,
        "ts": ts,
        "event_type": event_type,
        "amount_usd": amount,
    }


def reference_window_aggregates(writes):
    events, late_counts, watermark = (
        defaultdict(dict),
        defaultdict(int),
        writes[0]["ts"],
    )
    for row in writes:
        watermark, window = max(watermark, row["ts"]), row["ts"].replace(
            second=0, microsecond=0
        )
        late_counts[window, row["event_type"]] += watermark >= window + WINDOW_RETENTION
        if watermark < window + WINDOW_RETENTION:
            events[window, row["event_type"]][row["ts"]] = row["amount_usd"]
    return [
        {
            "time_window": window,
            "event_type": event_type,
            "events": len(events[window, event_type]),
            "revenue_usd": sum(events[window, event_type].values(), 0.0)
            * bool(event_type),
            "late_writes": count,
            "closed": watermark >= window + WINDOW_RETENTION,
        }
        for (window, event_type), count in late_counts.items()
    ]


@pytest.fixture(scope="module")
def writes():
    rng = random.Random(5)
    delays = [0, 0, 0, 30, 300, 630, 660, 690, 2400]
    return [
        write(
            i,
            at(i // 4 * 30 - rng.choice(delays)),
            rng.choice(["iap_purchase", None]),
            i / 8,
        )
        for i in range(600)
    ]


def test_window_closes_exactly_at_expiry_and_stays_closed(site):
    before_expiry = at(minutes=11, microseconds=-1)
    at_expiry = at(minutes=11)
    batches = [[at(), before_expiry, at(1), at_expiry], [at(2)], []]
    for batch_index, timestamps in enumerate(batches):
        site.land(
            GAME_EVENTS,
            [write(10 * batch_index + i, ts) for i, ts in enumerate(timestamps)],
        )
        site.stream(start_game_flow, expiry="10m")
    first_window = site.read("game_minutes").orderBy("time_window").first()
    assert (first_window.events, first_window.late_writes, first_window.closed) == (
        2,
        1,
        True,
    )
