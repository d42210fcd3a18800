"""Tables maintained incrementally with Structured Streaming.

Rows can arrive months late and must still be included, so no query sets a watermark. No query uses
a state store either: each table's state is in its change log. Every table converges to its batch
equivalent regardless of input order, batch boundaries or duplicate delivery.
"""
