"""Data sources and sinks: the ticker endpoint, the data lake, stored tables and a SQL database."""
