"""Jobs that summarize the stored plays and compare the two buckets of late shots."""
