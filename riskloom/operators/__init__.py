"""DataFrame -> DataFrame operators: cohorts, rollups, finance, feed, features, rules."""
