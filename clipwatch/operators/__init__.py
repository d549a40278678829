"""General interval operators over entity-keyed ``[start, end)`` rows."""
