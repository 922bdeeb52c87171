"""Reporting datasets for the dashboard."""
