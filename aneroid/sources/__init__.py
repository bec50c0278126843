"""Data sources and sinks outside the warehouse: file systems and relational databases."""
