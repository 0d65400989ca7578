"""Readers for the bureau extract, the scorecard and JSON requests, and the sinks."""
