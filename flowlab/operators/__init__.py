"""DataFrame-to-DataFrame operators: ingestion, profiling, splits, scaling, models, metrics."""
