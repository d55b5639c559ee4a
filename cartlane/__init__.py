"""cartlane: cart-abandonment analytics for online-store clickstreams on Spark.

Raw shopper events land from a topic into a bronze table, are parsed,
validated and deduplicated into a clean (silver) table, rolled up into
shopping sessions and abandoned carts, reported by hour, and turned into
recovery messages recorded in an append-only ledger.

Importing the package starts no Spark session; every function takes
DataFrames (or a session and paths) and returns DataFrames.
"""

__version__ = "0.1.0"
