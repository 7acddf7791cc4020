"""Staging views, the star schema, reporting views and their storage."""
