"""staylens: Spark-native analytics for short-term rental listings.

The package turns a listing export (or the raw zipped CSV drops it comes from)
into a checked dimensional model, price reports, a gridded price heatmap and
average-price lookups, and keeps the listing state current from a change feed.
Everything is expressed as DataFrame operators so that Catalyst plans the work
and the same code runs on a laptop or a large cluster.
"""

__all__ = ["schema", "session"]
