"""Training-data operators: cleaning, deduplicating, archiving, packing and sharding text.

Every operator takes and returns DataFrames; :mod:`planalytics.llm.jobs` has one
``job(spark, folder)`` per operator over the stored tables. Nothing outside this
subpackage imports it.
"""
