"""Two-level service categorization of professional and institutional claim lines."""
