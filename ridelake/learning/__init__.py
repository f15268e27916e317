"""Models trained on trip data: fare rates, durations, tips, demand, zone clustering and anomaly detection."""
