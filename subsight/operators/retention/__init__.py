"""Subscriber acquisition, reactivation, churn and retention metrics."""
