"""A lakehouse for a parcel network, written with Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
