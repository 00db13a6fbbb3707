"""Metrics for the dashboard and for analysts: totals, trends, contextual indicators and fast approximations."""
