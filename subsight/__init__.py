"""Spark jobs for customer analytics in subscription commerce.

* ``sources``: readers and writers for input tables and job outputs.
* ``functions``: column expressions.
* ``operators``: reusable DataFrame transformations.
* ``models``: propensity models.
* ``jobs``: restartable batch jobs that publish tables.
* ``streaming``: tables updated incrementally with Structured Streaming.
* ``plans``: predefined queries over a directory of input tables.
"""

__version__ = "0.1.0"
