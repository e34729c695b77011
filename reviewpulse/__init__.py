"""reviewpulse: hotel-review rating analytics on Spark.

The package prepares labelled review datasets, trains and evaluates a TF-IDF
rating classifier, scores reviews in batch and with Structured Streaming,
computes sliding-window statistics of rating, length and latency, and turns the
results into metric time series with rates, rollups, dashboard panels and
sustained-threshold alerts.  Every operator is a ``DataFrame -> DataFrame``
function; the ``plans`` package composes them into named jobs that read a
folder of Parquet tables.
"""

__version__ = "0.1.0"
