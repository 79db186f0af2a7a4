"""Structured Streaming jobs: feeds reconciled as they land, statements ingested as mail lands."""
