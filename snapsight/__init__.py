"""Pre-snap analytics and ball recipient prediction for football tracking data, on Spark."""

from snapsight.rules import Rules
from snapsight.sources.season import Season

__all__ = ["Rules", "Season"]
