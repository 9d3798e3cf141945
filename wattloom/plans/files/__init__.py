"""CSV file pipeline."""
