"""Models trained on trip data. Each is fitted to aggregates, so training scans the trips only once."""
