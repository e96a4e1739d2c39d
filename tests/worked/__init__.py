"""Small test scenarios with expected rows derived by hand from the rules, not from query output."""
