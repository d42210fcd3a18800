"""Reconciliation, export and loading of multi-touch attribution results."""
