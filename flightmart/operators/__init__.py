"""Distributed operators that handle heavily skewed keys while keeping results exact."""
