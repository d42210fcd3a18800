"""Journey paths and multi-touch attribution."""
