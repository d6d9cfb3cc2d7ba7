"""DataFrame -> DataFrame jobs of the relevance pipeline."""
