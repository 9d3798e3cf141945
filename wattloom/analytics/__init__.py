"""Supply, demand and price metrics computed from cleaned time series."""
