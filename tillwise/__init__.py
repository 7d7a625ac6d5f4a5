"""Tillwise: customer analytics over invoice lines, built on Spark DataFrames."""

__version__ = "0.1.0"
