"""Structured Streaming ingestion of ledger lines into the ledger store."""
