"""Models for delivery times, cancellations, demand, zones, shift anomalies and road networks."""
