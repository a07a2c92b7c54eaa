"""Taxi traffic analytics: routes, demand and fleet utilization."""
