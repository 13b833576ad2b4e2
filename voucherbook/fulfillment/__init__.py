"""Voucher fulfilment analytics: redemption delays, refunds, backlogs and shop tier history."""
