"""Spark jobs that forecast whether a training session leads to adoption within 7, 90 and 120 days."""

__version__ = "0.1.0"
