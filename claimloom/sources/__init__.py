"""Table I/O: input schemas, readers and the output table store."""
