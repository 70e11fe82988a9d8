"""Readers for landed telemetry, and decoders that parse its wire formats into typed rows.

Decoders are stateless and shuffle-free, so the same function works for batch and streaming input.
Each returns valid and invalid records together; split them with ``rejects.accepted`` and
``rejects.rejected``.
"""
