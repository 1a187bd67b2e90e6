"""flowlab: network-flow ingestion, profiling and classification on Apache Spark.

The library turns capture exports (one line per conversation between two
endpoints) into a clean, labelled flow table, profiles its features, makes
reproducible splits, and trains exact k-nearest-neighbour and CART decision
tree classifiers that detect malware or name the application behind a flow.
Every operator is a function from DataFrames to DataFrames; models and
reports come back as DataFrames too.
"""

__version__ = "0.1.0"
