"""General ``DataFrame -> DataFrame`` operators: profiling, cleaning, grouping, ranking,
statistics, keyed merges, incidents, sampling, quantiles, models and clusters."""
