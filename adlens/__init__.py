"""adlens: advertising impression and click analytics on Spark.

The library turns raw impression and click feeds into typed tables, checks
them, attributes click revenue to impressions and reports per app and country.
Every operator is a lazy DataFrame-in, DataFrame-out function built from
Spark's own functions; only loaders' checks, writers and whole jobs run actions.
"""

SEGMENT = ("app_id", "country_code")

__all__ = ["SEGMENT"]
