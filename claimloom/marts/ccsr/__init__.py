"""Diagnoses and procedures grouped into clinical categories (CCSR), as long and wide tables."""
