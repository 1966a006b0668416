"""Generic DataFrame operators with no market- or news-specific logic."""
