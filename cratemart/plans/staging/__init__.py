"""Staging logic shared by all jobs: sales validation, current revisions and location lookups."""
