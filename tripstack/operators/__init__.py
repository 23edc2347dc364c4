"""DataFrame -> DataFrame operators: quality rules, change data, analytics,
sketches, graph algorithms and models.  None of them does I/O."""
