"""Analytical queries on the warehouse, implemented as DataFrame transformations."""
