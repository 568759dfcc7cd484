"""The sales fact table, its source invoices and the dashboard datasets derived from them."""
