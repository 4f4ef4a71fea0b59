"""Jobs: each reads a data folder and returns its result as a DataFrame."""
