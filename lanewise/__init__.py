"""Road-traffic warehouse, reports and sensor streams on PySpark."""

__version__ = "0.1.0"
