"""Batch jobs that load, repair and audit a warehouse. Each job is safe to interrupt at any point and rerun."""
