"""Structured Streaming jobs that keep warehouse tables up to date without dropping out-of-order rows."""
