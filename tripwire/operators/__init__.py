"""DataFrame -> DataFrame operators: rule tagging, windows, statistics, rollups, merges and alerts."""
