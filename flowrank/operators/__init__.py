"""DataFrame operators: pairing, trips, measures, top-k and model aggregates."""
