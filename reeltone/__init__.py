"""Sentiment analysis of review text on Apache Spark.

The package is layered from the bottom up: ``functions`` (column expressions), ``operators``
(DataFrame transformations), ``sources`` (storage), ``plans`` (batch jobs), ``streaming`` (streaming
jobs) and ``queries`` (predefined reports over a directory of tables).
"""

__version__ = "0.1.0"
