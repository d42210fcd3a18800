"""Upsells, downgrades and cross-sells relative to the previous order."""
