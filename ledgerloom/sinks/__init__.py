"""Sinks: versioned publishing of reports, combined statement CSVs, archives and quarantine tables."""
