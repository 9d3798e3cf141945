"""Supply and demand dashboard queries."""
