"""Jobs: named, end-to-end queries from input tables to results (and stored tables)."""
