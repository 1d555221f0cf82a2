"""Structured Streaming: continuous ingest of deliveries and the plan state merged batch by batch."""
