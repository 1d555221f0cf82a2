"""Planning and budget analytics for nested work-plan form submissions, on Spark.

The package turns form submissions (one row per submitted sub-activity version)
and their repeat groups (implementation dates, places with targets, external
funders) into coded annual plans, calendars, training and monthly plans,
expense allocations, funding summaries, timelines and dated snapshots.

Layout:

* ``sources``   -- reading the tables, raw JSON deliveries, form catalogue,
                   published snapshots.
* ``functions`` -- Column expressions (text, dates, money, funder codes).
* ``operators`` -- DataFrame -> DataFrame building blocks (versions, labels,
                   numbering, codes, intervals, calendar, places, funding,
                   medians, summaries).
* ``plans``     -- the report tables and analyses built from the operators,
                   and ``jobs`` with one ``(spark, folder)`` function per query.
* ``streaming`` -- continuous ingest of deliveries with Structured Streaming,
                   compaction of its outputs, and the plan state merged
                   batch by batch.
"""

__all__ = ["config"]
