"""DataFrame-to-DataFrame operators: reports, quality checks, feed comparisons, models."""
