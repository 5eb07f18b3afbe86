"""Jobs: each takes a session and the folder of stored tables."""
