"""solweave: solar-panel telemetry enrichment on Apache Spark.

Readings from panels and observations from a weather service arrive as keyed
records on a log.  This package parses, cleans, joins and reports on them with
the DataFrame API and Structured Streaming, so the same code runs on a laptop
and on a large cluster.

Layout:

* ``sources``   - readers for the registry file, the keyed topic log and the
                  raw weather-service responses; writers for the topic log.
* ``functions`` - column expressions (time buckets, UTC days, power, strict
                  JSON field access, name folding).
* ``operators`` - reusable DataFrame-to-DataFrame operators (the enrichment
                  join, match counting, payload dedup, exact percentiles,
                  sessions and gaps, upserts, connected components).
* ``plans``     - the batch jobs, each a function of (spark, data_dir).
* ``streaming`` - the continuous jobs, with checkpoints and file sinks.
"""

__all__ = ["settings", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs,
# mapInPandas and stateful-stream functions) are shipped with the task, so
# executors need no copy of the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
