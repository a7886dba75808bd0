"""Multi-step batch jobs that read, validate and write: ingests, refreshes, merges and exports."""
