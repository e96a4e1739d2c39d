"""Group claims billed for the same hospital stay into inpatient encounters."""
