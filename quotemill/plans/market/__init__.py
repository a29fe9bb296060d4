"""Prices, returns and indicators for charts and dashboards."""
