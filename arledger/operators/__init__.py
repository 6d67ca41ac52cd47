"""The receivables jobs as DataFrame operators over a Ledger."""
