"""Operators Spark does not ship: graph components, pair expansion, heavy hitters."""
