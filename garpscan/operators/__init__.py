"""Reusable DataFrame transformations that the plans compose."""
