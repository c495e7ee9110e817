"""Trailhouse: a Spark data lake and warehouse for a website's visit and search feeds."""

__version__ = "0.1.0"
