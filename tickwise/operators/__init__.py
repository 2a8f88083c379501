"""DataFrame operators: windows, indicators, market series, datasets, scoring."""
