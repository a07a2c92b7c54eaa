"""Graph algorithms over taxi zones. Trips are aggregated to one edge per zone pair, then joined iteratively."""
