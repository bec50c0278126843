"""A data warehouse for hourly weather observations and pressure analysis, built on Apache Spark."""

__version__ = "0.1.0"
