"""facetwork: a Spark-native clickstream-to-sales warehouse.

Raw web-shop behaviour events are enriched with IP geolocation and product
pages, profiled, cleaned, pseudonymised and modelled into a star schema and a
flat sales mart, with data-quality checks.  Every job is a function from
DataFrames to DataFrames; Spark plans and distributes the work.
"""

__version__ = "0.1.0"
