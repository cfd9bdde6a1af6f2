"""Structured Streaming loaders that keep the order-line, product revenue and quote tables
current while deliveries arrive, with checkpoints for exactly-once resume."""
