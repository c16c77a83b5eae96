"""Data sources and sinks: input files, price providers, lake layers and SQL tables."""
