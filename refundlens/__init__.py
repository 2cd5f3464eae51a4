"""refundlens: return-abuse analytics on Spark.

The library turns retail order and return tables into per-customer behaviour
features, scores customers with three distributed anomaly detectors (isolation
forest, density noise and z-score), and derives review queues, evaluation
metrics and trend reports from the scores.  Every operator is a function of
DataFrames, so Catalyst plans and optimises each job as a whole.

Layout:

* ``sources``    - declared schemas, table loading and CSV export.
* ``functions``  - column expressions shared by the operators.
* ``operators``  - DataFrame -> DataFrame building blocks (features, detectors,
  evaluation, reports, marketplace normalisation).
* ``plans``      - runnable jobs: one function ``(spark, data_dir)`` per query.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
