"""Retail transactions: staging, the fact table, daily totals and their reports."""
