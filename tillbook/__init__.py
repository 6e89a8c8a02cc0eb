"""Customer and sales analytics for restaurant orders, built on PySpark."""

__version__ = "0.1.0"
