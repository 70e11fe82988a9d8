"""Synthetic keystroke data and a sequential reference implementation of key hits."""

import random
from collections import defaultdict

from tests.support.rows import at

MODIFIERS = ("Key.shift", "Key.shift_r", "Key.alt_gr", "Key.cmd")
OTHER_KEYS = ("'a'", "'+'", "Key.Shift", "Key.caps_lock", None)


def random_keystrokes(count: int) -> list[dict]:
    """Generate keystrokes sorted by ID, with unmatched releases and out-of-order timestamps."""
    rng = random.Random(count)
    return [
        {
            "stroke_id": stroke_id,
            "device": rng.choice("aab"),
            "ts": at(rng.randrange(100)),
            "key_name": rng.choice(MODIFIERS + OTHER_KEYS),
            "pressed": rng.random() < 0.55,
        }
        for stroke_id in sorted(rng.sample(range(-count, 2 * count), count))
    ]


def reference_key_hits(keystrokes: list[dict]) -> list[dict]:
    state_by_device, hits = defaultdict(dict), []
    for keystroke in keystrokes:
        modifier_state = state_by_device[keystroke["device"]]
        if keystroke["key_name"] in MODIFIERS:
            modifier_state[keystroke["key_name"]] = keystroke["pressed"]
        elif keystroke["pressed"]:
            keys = [
                *sorted(filter(modifier_state.get, modifier_state)),
                str(keystroke["key_name"]),
            ]
            source_fields = {
                name: keystroke[name] for name in ("stroke_id", "device", "ts")
            }
            hits.append({**source_fields, "hits": "+".join(keys)})
    return hits
