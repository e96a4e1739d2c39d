"""Data-quality tests and failure reports for the three claims input tables."""
