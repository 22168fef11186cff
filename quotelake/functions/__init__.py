"""Pure column expressions built from Spark functions, independent of the session time zone."""
