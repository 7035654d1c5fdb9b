"""The jobs, each a function of (spark, table folder) returning a DataFrame."""
