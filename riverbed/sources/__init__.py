"""Readers: parquet tables, topic logs (changelogs, start offsets), producer files,
wide-column cells, text files, JDBC tables and live topics."""
