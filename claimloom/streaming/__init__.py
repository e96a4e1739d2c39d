"""Structured Streaming jobs that incrementally update tables as claim files arrive.

Each job processes the data that arrived since its last run and stops, so it can be scheduled as
often as needed. Claims can arrive years late, so there are no watermarks and no data is dropped.
"""
