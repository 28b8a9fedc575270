"""Column expressions shared by the jobs: exact arithmetic, wall-clock time, ordering and measures."""
