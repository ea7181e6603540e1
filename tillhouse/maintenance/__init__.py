"""Table maintenance: merges, history, compaction, backfills and exports."""
