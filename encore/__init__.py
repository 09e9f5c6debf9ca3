"""encore: Spark analytics for the events of a music-listening service.

The package turns raw listening events (from CSV files, a message topic or a
Parquet lake) into warehouse tables and reports: per-song play counts, top
songs, active users, inactivity-based sessions, audience breakdowns, stream
jobs that keep those tables current, and data-quality audits.

Layout:

- ``functions``: column expressions (time parsing, payload encoding, ids).
- ``sources``: readers and writers (Parquet tables, CSV, topic, lake).
- ``operators``: reusable DataFrame transformations (filters, sessionizing,
  top-k, sketches, graph iterations, pair counting).
- ``plans``: the named jobs, each a ``(spark, tables_dir) -> DataFrame``
  function plus the ``DataFrame -> DataFrame`` model it wraps.
- ``streaming``: Structured Streaming forms of the lake writer and the marts.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (pandas batch functions, stream state
# functions) is shipped by value, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
