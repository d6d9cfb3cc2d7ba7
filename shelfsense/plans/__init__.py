"""End-to-end jobs: each reads the relevance tables from a folder and returns a DataFrame."""
