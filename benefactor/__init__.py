"""benefactor: onboarding of legacy donor-database exports on Apache Spark.

The package turns raw exports of constituents (people and companies), their
email addresses and their gifts into a clean import table, a tag usage report
and a data-quality report, plus analytic and streaming jobs over the same
data.  Every step is a DataFrame transformation built from Spark's own
expressions, so it runs unchanged on a laptop or on a large cluster.

Layout:

* ``functions``  column expressions (text cleaning, dates, money, tags, ...)
* ``sources``    readers and writers (tables, CSV exports, tag mappings)
* ``operators``  DataFrame to DataFrame steps (dedupe, joins, aggregates, QA)
* ``plans``      end-to-end jobs, one function per query, taking
                 ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
