"""Plans that backfill the streaming jobs from a source table."""
