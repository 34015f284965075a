"""Writers: keyed upserts, gzip and time-bucketed text, topic folders and live topics,
wide-column cells and search-index folders."""
