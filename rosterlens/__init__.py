"""Audit university course catalogues against their timetables with Spark."""

__version__ = "0.1.0"
