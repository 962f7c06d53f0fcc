"""Forecasting of contact-centre workload on Spark."""
