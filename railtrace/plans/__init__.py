"""Multi-step plans: stored layers, training preparation and models."""
