"""tessera: review, graph, news, message and model analytics as Spark jobs.

Every capability is a plain function from DataFrames (or Columns) to a DataFrame
(or Column), so that Catalyst sees one declarative plan per job:

* ``tessera.sources``   - declared table schemas, file formats and sinks
* ``tessera.functions`` - Column expressions (text, URLs, HTML, dates, sentiment)
* ``tessera.operators`` - reusable DataFrame operators (top-k, latest-by-key, ...)
* ``tessera.plans``     - end-to-end batch jobs over the raw tables
* ``tessera.ml``        - model jobs on ``pyspark.ml``
* ``tessera.streaming`` - Structured Streaming jobs over the message log and feeds
"""

__version__ = "0.1.0"
