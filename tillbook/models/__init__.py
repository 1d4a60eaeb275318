"""Demand, customer, recommendation and anomaly detection models trained on the fact table."""
