"""Readers for the input tables, the storage zones and the REST service."""
