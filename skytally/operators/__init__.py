"""DataFrame operators: preparation, delay statistics, trajectories, airspace and models."""
