"""Per-ticker indicators computed from cleaned bars: trend, risk, volume and calendar returns."""
