"""Data sources and sinks: input definitions, table definitions and storage backends."""
