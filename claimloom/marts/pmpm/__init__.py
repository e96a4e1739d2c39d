"""Paid and allowed amounts per member per month (PMPM), by service category."""
