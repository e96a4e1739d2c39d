"""Ingest CSV feeds into typed tables, quarantining invalid lines with a rejection reason."""
