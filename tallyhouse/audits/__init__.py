"""Filing audits: field validation, reconciliation of totals and detection of suspicious payments."""
