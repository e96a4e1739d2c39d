"""Generic DataFrame operators shared across marts.

They assume heavy skew: a single key may account for a third of all rows. Groups are pre-aggregated
before shuffling, and a window over a whole key sees a bounded number of rows per calendar day.
"""
