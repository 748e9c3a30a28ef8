"""estatelens: property-listing analytics as Spark jobs.

Turns captured listing pages and archived listing records into typed, cleaned
tables and market statistics: crawl replay (index pages -> cards -> detail
pages -> 25-field records), record cleaning, price history, market profiles,
fair-value models and streaming alerts. Every job is a DataFrame -> DataFrame
function; :mod:`estatelens.jobs` wires them to a folder of Parquet tables.
"""

__all__ = ["jobs"]
