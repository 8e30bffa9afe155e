"""Spark jobs that correlate school results with local crime and predict student readiness."""

__version__ = "0.1.0"
