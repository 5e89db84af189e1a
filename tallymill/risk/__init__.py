"""Alerts, case building and sampling for compliance and audit."""
