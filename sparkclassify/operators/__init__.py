"""DataFrame-to-DataFrame steps: cleaning, profiling, sampling, metrics, features, models."""
