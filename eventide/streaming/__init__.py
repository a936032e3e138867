"""Structured Streaming forms of the jobs: feeds read as streams, processed
per micro-batch with per-row arrival-order lateness, state kept in tables
under the shared checkpoint folder."""
