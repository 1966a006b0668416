"""Structured Streaming versions of the incremental jobs. Each produces the same tables as its batch equivalent."""
