"""NumPy and Arrow kernels that process one batch of rows in a task. Spark does all grouping, joining and sorting."""
