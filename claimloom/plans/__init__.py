"""Orchestration of table definitions into runs, marts and full builds."""
