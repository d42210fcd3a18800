"""Scores from the propensity models."""
