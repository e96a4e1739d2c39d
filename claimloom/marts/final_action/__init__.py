"""Final-action claim lines, net of resubmissions, adjustments and reversals."""
