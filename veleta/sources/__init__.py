"""Data sources and sinks: input tables, the weather service, files and the store."""
