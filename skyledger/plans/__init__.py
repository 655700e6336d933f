"""Jobs composed from operators, and the named queries that run them over a data folder."""
