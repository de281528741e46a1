"""adlens: mobile advertising log analytics on Spark DataFrames.

Ingest delimited bid logs into typed tables, report the request-to-click funnel by many
dimensions, enrich events with app names and geohash business areas, tag events, link
device identifiers into identity components and build weighted audience profiles.
Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
