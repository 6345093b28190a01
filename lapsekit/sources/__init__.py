"""Readers and writers for the churn workload's tables, models and logs."""
