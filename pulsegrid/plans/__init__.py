"""End-to-end jobs: each takes a session and the folder holding the input
tables, and returns its result as a DataFrame."""
