"""railpulse: rail-disruption analytics on Apache Spark.

The library turns a feed of train-disruption reports into typed tables, keeps only
newer versions of each disruption, counts disruptions by stop, train and cause (in
total and per UTC day), computes the delay at every impacted stop, and exports the
results as JSON documents for a search index.  Every job is a ``DataFrame ->
DataFrame`` function, so the same code runs over stored history (batch) and over a
live log (Structured Streaming).
"""

__version__ = "0.1.0"
