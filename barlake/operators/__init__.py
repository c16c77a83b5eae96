"""Reusable DataFrame transformations for building the lake layers and reports."""
