"""DataFrame operators: dimensions, quality profiles, recodes, cohort
statistics and trends, program means, rankings, fuzzy matching,
approximations and forecasts. `sql/` holds DuckDB statements that state the
expected rows of many of them."""
