"""DataFrame operators: preparation, profiling, rebalancing, ranking,
fitting, evaluation and partial dependence."""
