"""Convert key press and release events into hits that list the modifiers held at each press."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.latest import last_row_per_key
from tidegauge.operators.totals import equal_blocks, with_last_known

# Modifier key names, in the order they appear in a hit.
MODIFIERS = (
    "Key.alt",
    "Key.alt_gr",
    "Key.alt_l",
    "Key.alt_r",
    "Key.cmd",
    "Key.cmd_l",
    "Key.cmd_r",
    "Key.ctrl",
    "Key.ctrl_l",
    "Key.ctrl_r",
    "Key.shift",
    "Key.shift_l",
    "Key.shift_r",
)
UNKNOWN_KEY = "None"

HIT_SCHEMA = "stroke_id bigint, device string, ts timestamp, hits string"


def get_latest_strokes(strokes: DataFrame) -> DataFrame:
    """Return the latest stroke per device and modifier.

    All non-modifier keys collapse into one row per device, a release with a null ``key_name``.
    """
    modifier = F.when(F.col("key_name").isin(*MODIFIERS), F.col("key_name"))
    masked = {"key_name": modifier, "pressed": F.col("pressed") & modifier.isNotNull()}
    return last_row_per_key(
        strokes.withColumns(masked), ["device", "key_name"], ["stroke_id"]
    )


def flag_late_strokes(strokes: DataFrame, processed: DataFrame) -> DataFrame:
    """Add ``is_late``, true if ``stroke_id`` is at most the device's highest ``processed`` id."""
    watermarks = processed.groupBy("device").agg(F.max("stroke_id").alias("reached"))
    is_late = (F.col("stroke_id") <= F.col("reached")).eqNullSafe(True).alias("is_late")
    return strokes.join(watermarks, "device", "left").select(*strokes.columns, is_late)


def compute_hit_updates(strokes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute hits for new strokes, and recompute them for ``history`` strokes that follow one."""
    first_new_ids = strokes.groupBy("device").agg(F.min("stroke_id").alias("first_new"))
    device_history = history.join(first_new_ids, "device", "left_semi").select(
        *strokes.columns
    )
    hits = key_hits(strokes.unionByName(device_history)).join(first_new_ids, "device")
    return hits.filter(F.col("stroke_id") >= F.col("first_new")).drop("first_new")


def key_presses(strokes: DataFrame) -> DataFrame:
    """Return the strokes that produce a hit: non-modifier presses, including unknown keys."""
    return strokes.filter(
        F.col("pressed") & ~F.col("key_name").isin(*MODIFIERS).eqNullSafe(True)
    )


def key_hits(strokes: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Return one row per non-modifier key press, with ``hits`` like ``Key.cmd+Key.shift+'s'``.

    A modifier is held on a device from its press to its next release, in ``stroke_id`` order.
    Strokes are split into ``num_blocks`` equal-sized blocks, by default a few per cluster core, so
    a high-volume device is distributed across many tasks.
    """
    key, pressed = F.col("key_name"), F.col("pressed")
    changes = {
        f"held_{i}": F.when(key == name, pressed) for i, name in enumerate(MODIFIERS)
    }
    relevant = strokes.filter(pressed | key.isin(*MODIFIERS))
    block_count = num_blocks or 4 * strokes.sparkSession.sparkContext.defaultParallelism
    block = equal_blocks(strokes, "stroke_id", block_count)
    with_state = with_last_known(relevant, ["device"], "stroke_id", block, changes)
    held = [
        F.when(F.col(state), name)
        for state, name in zip(changes, MODIFIERS, strict=True)
    ]
    hits = F.concat_ws("+", *held, F.coalesce(key, F.lit(UNKNOWN_KEY)))
    return key_presses(with_state).select(
        "stroke_id", "device", "ts", hits.alias("hits")
    )
