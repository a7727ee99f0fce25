"""Reports on the feed, the stores and the counts: audits, rankings, time series, co-occurrence and sketches."""
