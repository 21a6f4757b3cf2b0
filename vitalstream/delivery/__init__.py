"""Delivery of alerts and push messages to external services, with a receipt for each."""
