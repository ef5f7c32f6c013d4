"""DataFrame operators; each takes column names and returns a DataFrame."""
