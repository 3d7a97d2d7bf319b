"""End-to-end streaming jobs. Each resumes from its output directory without loss or duplicates."""
