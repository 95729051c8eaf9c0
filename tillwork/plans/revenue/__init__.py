"""Revenue analytics: sales and billing by employee and period, and bill reconciliation."""
