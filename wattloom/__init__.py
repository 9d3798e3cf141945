"""Profile, repair and analyse electricity time series with PySpark."""

__version__ = "0.1.0"
