"""Receivables, the general ledger, purchases, payroll and fixed assets."""
