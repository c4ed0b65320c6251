"""sokoni: retail analytics on Spark.

Loads the exports of an online grocery (orders, order lines, payments,
deliveries, inventory, suppliers and the operations team's sheet tabs),
cleans them, builds a star schema and daily business metrics, serves
personal-data-free views and checks data quality before results are
published.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's own column expressions, so Catalyst plans, prunes and
pushes down the whole pipeline.

Layout:

- ``sokoni.functions``: reusable column expressions (trimming, dates,
  phones, amounts, codes, masking).
- ``sokoni.sources``: raw table readers, CSV and sheet ingestion, and
  table sinks with atomic replace and append.
- ``sokoni.operators``: the models: staging, intermediate, facts,
  dimensions, metrics, reports, governed views, job-log reports and
  quality checks.
- ``sokoni.plans``: jobs that take a raw-data folder and run a model or
  a whole build end to end.
- ``sokoni.streaming``: incremental delivery metrics with Structured
  Streaming.
"""

__all__ = ["schemas"]
