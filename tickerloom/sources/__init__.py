"""Data I/O: declared schemas, stored tables, provider responses and label files."""
