"""Next-year projections, targets and territory planning."""
