"""Short example queries for common questions about the order book, to run as is or adapt.

Each takes a SparkSession and the path to the source tables, and demonstrates one building block of the larger jobs.
"""
