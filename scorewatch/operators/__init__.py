"""DataFrame-in, DataFrame-out operators, grouped by the part of the life cycle they serve."""
