"""Models trained on clean bars: forecasts, segments, regimes and anomaly scores."""
