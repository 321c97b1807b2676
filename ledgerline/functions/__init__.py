"""Scalar helpers and business rules as Spark Column functions."""
