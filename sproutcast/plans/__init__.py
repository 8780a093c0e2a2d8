"""End-to-end jobs that chain the operators between input and output paths."""
