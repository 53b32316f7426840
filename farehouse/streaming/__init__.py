"""Streaming table updates. Late records are never dropped, and streams resume from checkpoints."""
