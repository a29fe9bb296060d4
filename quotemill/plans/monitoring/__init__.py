"""Reports on the health of the feed, from requests to landed rows."""
