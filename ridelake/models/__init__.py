"""The published models: staged trips, zone dimension, trip fact and monthly revenue."""
