"""DataFrame transformations: row selection, profiling, cleaning, features, models and metrics."""
