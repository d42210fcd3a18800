"""Predefined queries that apply operators to the input tables.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet`` for
each input table. Dates and other options are keyword arguments. A query that publishes tables takes
an ``output`` location; without one it writes to a scratch folder that exists for the lifetime of
the application.
"""
