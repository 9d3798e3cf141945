"""DataFrame transformations for any number of series, identified by key columns."""
