"""dugout: daily fantasy-baseball payloads to model-ready tables, on Spark.

Start with :mod:`dugout.jobs` (every job as ``job(spark, root)``),
:mod:`dugout.session` for session settings, and :mod:`dugout.plans` for the
ingest, flatten, audit and daily jobs built from the operators, sources and
column functions in the sibling packages.
"""

__version__ = "0.1.0"
