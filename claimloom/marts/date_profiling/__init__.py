"""Profile the distribution of members and claims over time to detect gaps in source data."""
