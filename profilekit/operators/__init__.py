"""DataFrame-to-DataFrame jobs of the profile pipeline."""
