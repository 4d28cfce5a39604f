"""Readers and writers: the raw export, the published ledger, CSV folders and the ledger table."""
