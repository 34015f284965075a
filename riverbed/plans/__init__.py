"""Jobs, each a function of (spark, data_dir, ...) returning a DataFrame, grouped by domain:
shop topics, producer feeds, logins, lookups, bus messages, delivery, metrics, staff documents,
words and accounts; ``exports`` holds the jobs that write their results."""
