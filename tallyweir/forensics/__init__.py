"""Forensic analyses of scam revenue, fund flows and suspicious payment patterns."""
