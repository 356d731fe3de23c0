"""bidlake: ad-exchange log analytics and audience profiling on Spark.

The library turns raw bid logs into a typed table, reports the request, bid,
win, impression, click and spend funnel along any dimension, derives weighted
audience tags, resolves device identifiers into users with connected
components and enriches positions with business areas from a geohash cache.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and runs the work in whole-stage generated code.  Input and output
locations are always arguments; nothing here names a data folder.
"""

__version__ = "0.1.0"
