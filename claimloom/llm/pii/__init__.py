"""PII detection and redaction using pattern matching and a character-level tagger."""
