"""General-purpose DataFrame operators, designed for skewed inputs where one key may hold most of the rows."""
