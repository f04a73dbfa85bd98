"""Readers for file deliveries, saved API pages and tables, plus table storage."""
