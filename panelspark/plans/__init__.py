"""The analyses and jobs of the panel, composed from the operators."""
