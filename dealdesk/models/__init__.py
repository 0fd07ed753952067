"""Deal outcome models. All share one interface, so any pricing operator works with any model."""
