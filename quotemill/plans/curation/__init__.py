"""Cleaned, enriched and aggregated views of the landed table."""
