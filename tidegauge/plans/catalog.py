"""Registry of plan modules."""

from tidegauge.plans import (
    edge,
    flights,
    game,
    keyboard,
    logs,
    metrics,
    model_calls,
    points,
    rollups,
    traces,
    upkeep,
    web,
)

MODULES = (
    edge,
    flights,
    game,
    keyboard,
    logs,
    metrics,
    model_calls,
    points,
    rollups,
    traces,
    upkeep,
    web,
)
