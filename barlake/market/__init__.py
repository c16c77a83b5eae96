"""Cross-ticker metrics: market index, breadth, benchmarks and monthly rankings."""
