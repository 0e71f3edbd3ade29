"""Incremental model loaded from numbered batches: one ledger fact table with insert-only dimensions."""
