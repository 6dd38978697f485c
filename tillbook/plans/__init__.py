"""The shop's batch jobs.

Each job takes a SparkSession and a shop directory containing stored tables, raw feeds or both, and
returns a DataFrame. Jobs never modify that directory: writes go to a private fork of the store.
"""
