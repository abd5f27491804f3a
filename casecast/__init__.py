"""Spark pipeline from raw outbreak reports and mask-wearing survey data to an evaluated model."""

__version__ = "0.1.0"
