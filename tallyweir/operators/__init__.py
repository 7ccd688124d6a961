"""Generic, skew-resistant DataFrame operators. None shuffles all rows of a key to one task."""
