"""Data quality monitoring and audits. Checks run on raw data unless stated otherwise."""
