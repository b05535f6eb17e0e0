"""Spark data cleaning and risk analytics for ports, trade, canals and inland routes."""

__version__ = "0.1.0"
