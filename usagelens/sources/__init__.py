"""Scans of the warehouse tables and landed files, and the sinks that write results."""
