"""Spark jobs that turn film and TV title dumps and ranked-list crawls into a ratings warehouse."""

__version__ = "0.1.0"
