"""Risk analysis: linked accounts, chargeback exposure and payment anomaly detection."""
