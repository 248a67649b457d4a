"""Spark ML models for imputing missing catalog values and profiling winning titles."""
