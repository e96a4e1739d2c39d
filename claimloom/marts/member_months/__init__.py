"""Enrollment periods and member months, the denominator for spend and utilization metrics."""
