"""Generic DataFrame transformations with no business logic."""
