"""The sixteen dimension tables of the star schema and their supporting reports."""
