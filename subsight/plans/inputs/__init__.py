"""Input table validation."""
