"""Shop settlement: the daily ledger, agreement rebates, payouts and reconciliation."""
