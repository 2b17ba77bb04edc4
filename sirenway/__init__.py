"""Emergency-response analytics on Spark: how weather and traffic affect response times."""

__version__ = "0.2.0"
