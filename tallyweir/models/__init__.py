"""Models trained on ledger data: classification, clustering, regression and anomaly detection."""
