"""payline: a Spark-native pipeline for cash dividend events.

A raw feed of payout events is landed append-only in a bronze table, typed,
quality-flagged and reduced to one canonical row per (symbol, ex_date) in a
silver table, and turned into three analytic gold tables: rolling yield
statistics, dividend growth and a payment calendar.  A broker log of the same
records can be ingested with Structured Streaming.

Sub-packages:

* ``functions``  column expressions (cleaning rules, growth arithmetic)
* ``operators``  DataFrame -> DataFrame steps (cleaning, dedupe, windows, marts, reports)
* ``sources``    feed readers and the Parquet table store the jobs write to
* ``plans``      end-to-end jobs (bronze, silver, gold, refresh) and query entry points
* ``streaming``  broker-log ingestion and streaming upserts
"""

__version__ = "0.1.0"
