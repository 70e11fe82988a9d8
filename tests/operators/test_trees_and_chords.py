import random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import make_df
from tests.support.strokes import reference_key_hits, random_keystrokes
from tidegauge.operators.chords import key_hits
from tidegauge.operators.span_trees import span_depths
from tidegauge.sources.landed import KEY_EVENTS, SPANS


def make_edge_case_links():
    """Return (trace, span, parent) tuples for chains, stars, cycles, orphans and duplicates."""
    rng = random.Random(7)
    return [
        *[("chain", f"s{i}", f"s{i - 1}" if i else "") for i in range(65)],
        *[("star", f"s{i}", "s0" if i else "gone") for i in range(30)],
        *[
            ("ring", f"s{i}", f"s{(i + 1) % 4}" if i < 4 else f"s{i - 1}")
            for i in range(12)
        ],
        *[("random", f"s{i}", f"s{rng.randrange(70)}") for i in range(60)],
        ("self", "s0", "s0"),
        ("alone", "s0", None),
        *[
            ("twice", "a", None),
            ("twice", "b", "z"),
            ("twice", "b", "a"),
            ("twice", "b", ""),
        ],
    ]


def reference_roots_and_depths(links):
    parents = {}
    for trace, span, parent in links:
        candidates = [
            parent_id for parent_id in (parents.get((trace, span)), parent) if parent_id
        ]
        parents[trace, span] = min(candidates, default=None)
    for trace, span in parents:
        root, depth = span, 0
        while (trace, parents[trace, root]) in parents and depth <= len(parents):
            root, depth = parents[trace, root], depth + 1
        ancestry = {
            "depth": depth,
            "top_span_id": root,
            "orphaned": parents[trace, root] is not None,
        }
        in_cycle = depth > len(parents)
        yield {
            "trace_id": trace,
            "span_id": span,
            **(dict.fromkeys(ancestry) if in_cycle else ancestry),
        }


@pytest.mark.parametrize(
    "small_trace_rows", [0, 20, 1024], ids=["joins", "both", "arrays"]
)
def test_span_depths_match_parent_traversal(spark, small_trace_rows):
    links = make_edge_case_links()
    rows = [
        {"trace_id": t, "span_id": s, "parent_span_id": parent}
        for t, s, parent in links
    ]
    depths_df = span_depths(make_df(spark, SPANS, rows), small_trace_rows)
    assert_same_rows(depths_df, list(reference_roots_and_depths(links)))


@pytest.mark.parametrize("blocks", [1, 16, 1000])
def test_key_hits_match_sequential_replay_for_any_block_size(spark, blocks):
    keystrokes = random_keystrokes(600)
    assert_same_rows(
        key_hits(make_df(spark, KEY_EVENTS, keystrokes), blocks),
        reference_key_hits(keystrokes),
    )
