"""Input sources, always read with an explicit schema."""
