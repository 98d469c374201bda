"""Data sources and sinks: input tables, the topic, snapshot files and the deal store."""
