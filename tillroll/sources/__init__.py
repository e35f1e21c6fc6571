"""Reading landed data and writing sinks."""
