"""DataFrame operators of the sales pipeline; each takes and returns DataFrames."""
