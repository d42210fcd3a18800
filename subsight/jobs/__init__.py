"""Restartable batch jobs that read a shop's input tables and publish output tables."""
