"""Curbside: loading, auditing, reporting on and modelling taxi trip records with Spark."""

__version__ = "0.1.0"
