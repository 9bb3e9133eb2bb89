"""moodwire: keyword sentiment over post feeds and message logs, on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column``
functions shared by batch jobs and Structured Streaming queries:

* ``moodwire.functions``  column expressions (text, time keys, scores, JSON)
* ``moodwire.operators``  tracking, scoring, log decoding, aggregation, reports
* ``moodwire.sources``    post and message sources, the log sink, stored tables
* ``moodwire.plans``      end-to-end batch jobs over a folder of input tables
* ``moodwire.streaming``  the continuous scoring and aggregation jobs
"""

__version__ = "0.1.0"
