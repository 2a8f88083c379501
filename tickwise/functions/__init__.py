"""Column-level helpers: dates in exchange zones, tickers, price cleaning and formatting."""
