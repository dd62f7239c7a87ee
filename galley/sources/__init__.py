"""Data sources and sinks: files, databases, the order topic, the warehouse and streaming sinks."""
