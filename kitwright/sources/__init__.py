"""Data sources and sinks: files, versioned folders and databases."""
