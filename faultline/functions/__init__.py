"""Column expressions shared by the jobs: missing markers, parsing, vehicle ids and hashing."""
