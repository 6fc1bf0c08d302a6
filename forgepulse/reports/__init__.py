"""Reports over the event table. Each takes a DataFrame of events and returns a DataFrame."""
