"""Structured Streaming jobs over the pixel logs read as growing folders of files.

Each event table arrives as files in ``ingest_time`` order and is read with
``readStream`` under its declared schema. Aggregates that only add up
(daily totals, rule counts) use Spark's own stateful aggregation with the
state store in the checkpoint; jobs whose result depends on arrival order
(lateness, redelivery) keep their small state in tables written per
micro-batch, so a restarted query resumes exactly where it stopped.
"""
