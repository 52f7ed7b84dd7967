"""playmart: a Spark-native warehouse load and analytics library for a music app.

It turns the app's raw JSON activity log and song catalog into typed staging
tables and a star schema (one play fact, four dimensions), checks keys and
required columns before anything is published, and answers the listening,
catalog, quality, streaming and modelling questions analysts ask of it.

Layout:

* ``functions`` - column expressions (time, numbers, text, JSON paths).
* ``sources``   - raw JSON loading, quarantine, and the table store.
* ``operators`` - reusable DataFrame operators (dedupe, identity, quality
  checks, sessions, sketches, graphs, intervals, models).
* ``plans``     - the star builders and the analytic queries, DataFrame in,
  DataFrame out.
* ``streaming`` - Structured Streaming versions of the incremental loads.
* ``jobs``      - entry points taking ``(spark, source_dir)`` that read the
  input tables and run one plan.
"""

__version__ = "0.1.0"
