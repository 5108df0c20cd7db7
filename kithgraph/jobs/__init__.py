"""End-to-end jobs that read input paths and write to an output directory. Each fails if its output already exists."""
