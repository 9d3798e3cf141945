"""Machine learning models. Spark processes the data; only model parameters are collected."""
