"""Identify upsell, downgrade and cross-sell orders and their decision times."""
