"""Batch jobs that read one lake layer and write the next."""
