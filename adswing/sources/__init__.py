"""Data sources and sinks: input tables, CSV extracts and stored results."""
