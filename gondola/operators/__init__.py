"""Reusable DataFrame transformations. They depend on column names but not on table locations."""
