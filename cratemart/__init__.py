"""Build, validate and analyse a beverage distributor's star-schema data mart with PySpark."""

__version__ = "0.1.0"
