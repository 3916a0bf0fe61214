"""Multi-step batch jobs: daily landing runs, backfills, refreshes and archiving."""
