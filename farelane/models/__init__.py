"""Models trained on event data. Spark aggregates the events into features, and training is reproducible."""
