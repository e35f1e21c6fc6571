"""Structured Streaming maintenance of warehouse tables from landed files."""
