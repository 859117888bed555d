"""Hourly wind and cloud forecasts from overlapping aerodrome bulletins, on Spark."""

__version__ = "0.1.0"
