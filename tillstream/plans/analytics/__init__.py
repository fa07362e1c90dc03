"""Transaction history analytics: time series, geographic and client breakdowns, and statistical estimates."""
