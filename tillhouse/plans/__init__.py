"""End-to-end batch jobs: import, star schema loads and publishing."""
