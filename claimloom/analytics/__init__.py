"""Analytics reports built on the marts: cost, utilization, outcomes and networks."""
