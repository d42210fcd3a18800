"""Spark MLlib propensity models, trained on historical data and evaluated on a held-out period."""
