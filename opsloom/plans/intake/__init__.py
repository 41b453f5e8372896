"""Support requests from a polled form. Each email address gets one notification and one ledger entry."""
