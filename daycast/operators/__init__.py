"""DataFrame operators: day-offset joins and feature rows, keyed reductions, runs and gaps, the rain tree."""
