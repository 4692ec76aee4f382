"""Composed queries and jobs built from the operators."""
