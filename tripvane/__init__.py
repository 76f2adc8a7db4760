"""Trip analytics on Spark.

Batch and streaming jobs over for-hire ride records: conversion and cleaning of
raw trips, zone enrichment, fare, distance, sharing and demand reports, zone
geometry and map tables, trip-flow graph metrics and learned estimators.
Every job is a DataFrame plan that Spark distributes; nothing is collected on
the driver.
"""

__version__ = "0.1.0"

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
