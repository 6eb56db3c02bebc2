"""rivulet: spend reports, interval joins, changelogs and change-data-capture jobs on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's own
column expressions, so Catalyst plans it and the same code serves batch and, where
Spark allows it, Structured Streaming input.

Layout:

- ``rivulet.sources``    declared table schemas, batch and stream readers, generators
- ``rivulet.functions``  column-level helpers: time conversion, tokenizers, JSON images
- ``rivulet.operators``  relational operators: windows, joins, changelogs, CDC, keyed rules
- ``rivulet.streaming``  stateful stream processors and the stream runner
- ``rivulet.sinks``      table, file and JDBC writers
- ``rivulet.plans``      the end-to-end jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
