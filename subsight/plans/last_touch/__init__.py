"""Last-touch attribution for product decisions."""
