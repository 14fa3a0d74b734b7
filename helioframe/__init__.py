"""helioframe: Spark jobs that turn raw solar X-ray sensor samples and flare reports into
labelled training tables.

The package is organised by role:

* ``functions`` - column expressions (time arithmetic, report-line tokens, class ranks, log flux).
* ``sources`` - readers and writers for the raw tables, the flare-report text, the event-service
  CSV and the sensor files.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (deduplication, resampling, gap fill,
  rolling features, event alignment, labels, runs and gaps).
* ``plans`` - the end-to-end jobs and reports, each a function of ``(spark, root)``.
* ``streaming`` - Structured Streaming versions of the jobs that keep results current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
