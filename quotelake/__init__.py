"""A PySpark data lake (Bronze, Silver, Gold) and analytics for currency-pair quotes."""

__version__ = "0.1.0"
