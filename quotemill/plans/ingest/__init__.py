"""The quote ingestion pipeline: fetch, publish, land and export."""
