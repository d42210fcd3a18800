"""Subscriber balance and flow metrics, and related audits."""
