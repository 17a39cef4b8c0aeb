"""Multi-stage jobs: extract-transform-load with restarts, backfills and merges."""
