"""Core data model: claims transformed into the input tables for the clinical marts."""
