"""Batch jobs and reports for the catalog, shop and store workloads."""
