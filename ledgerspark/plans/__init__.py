"""Composed jobs: several operators chained into one unit of work that writes tables."""
