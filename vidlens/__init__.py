"""vidlens: channel and video analytics on Spark.

The library turns landed API responses and weekly CSV extracts into typed
tables, derives publishing-time and engagement features, flags unusually
strong or weak videos, keeps a current-state videos table and a channel
history up to date through idempotent batch and streaming merges, and reports
on rankings, growth and the best times to publish.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
