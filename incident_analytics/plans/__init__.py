"""Jobs: each reads tables from a data folder and returns a result DataFrame."""
