"""nightsky: find the best times and places to watch the sky, on Spark.

The package turns raw weather forecasts and sky-position feeds into one wide,
scored observation table plus the checks, reports and incremental jobs built
around it.  Every operator is a plain ``Column -> Column`` or
``DataFrame -> DataFrame`` function built from Spark's built-in expressions, so
Catalyst plans the whole job and it runs unchanged on a laptop or a cluster.
"""

from nightsky.config import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
