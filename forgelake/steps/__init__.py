"""Queries that run each pipeline step in isolation over full tables, showing its input alongside its output.

A model combines many steps. Use these queries to trace an unexpected value to the step that produced it.
"""
