"""An Apache Spark pipeline that turns published quarterly accounting statements into validated indicators."""

__version__ = "0.1.0"
