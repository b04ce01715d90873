"""Readers, cleaners and writers of the ledger tables."""
