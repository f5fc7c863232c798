"""Jobs: each reads a dataset folder, runs one composed plan and returns its result."""
