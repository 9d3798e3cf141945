"""Price and import cost queries."""
