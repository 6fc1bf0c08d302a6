"""Models trained on the event table and evaluated on held-out data."""
