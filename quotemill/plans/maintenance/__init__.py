"""Repair and maintenance jobs for the topic, the landed table and the serving table."""
