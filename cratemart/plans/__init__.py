"""Batch jobs of the data mart, grouped by subject area.

Each job has two layers. The builder takes DataFrames and returns a DataFrame. The job function
takes a SparkSession and a data directory, reads the raw tables, calls the builder and writes the
result if it is a mart table. The `.sql` file of the same name defines the equivalent query.
"""
