"""Traveller and dashboard reports: on-time performance by carrier, location, month and route."""
