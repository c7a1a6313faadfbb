"""Column expressions shared by the jobs: time windows, JSON props, paths, id lists."""
