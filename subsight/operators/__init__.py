"""Reusable DataFrame transformations.

* ``core``: general-purpose transformations that handle key skew.
* ``orders``: upsells, downgrades and cross-sells.
* ``attribution``: last-touch and multi-touch marketing attribution.
* ``retention``: subscriber counts, inflows and outflows.
"""
