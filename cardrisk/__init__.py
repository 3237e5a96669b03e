"""Payment-card risk analytics on Spark.

The package turns landed card-transaction files into a validated star schema
and answers fraud questions over it with built-in Spark DataFrame operators:

* ``sources``   -- reading staged rows and raw CSV lines, latest-version facts
* ``functions`` -- column expressions shared by the analyses (rates, loss,
  names, bands, distance)
* ``operators`` -- the analyses: segments, entities, sequences, anomalies,
  reports, corrections and table layouts
* ``plans``     -- multi-step jobs (star-schema load, report batches, nightly
  refresh, dashboards, risk model) and the ``(spark, data_dir)`` job catalogue
* ``streaming`` -- Structured Streaming versions of the velocity, daily-total
  and fact-upsert jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
