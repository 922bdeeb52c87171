"""Batch jobs that write to a warehouse: landing, loading, full builds, incremental refreshes and maintenance.

Every job is safe to rerun after an interruption. Completed steps are skipped, and partial writes are never visible.
"""
