"""Jobs that inspect, read, compact and repair a directory tree of per-game files."""
