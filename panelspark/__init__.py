"""Clean, profile and cluster yearly regional indicators on Apache Spark, and publish them for a map dashboard."""

__version__ = "0.1.0"
