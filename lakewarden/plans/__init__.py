"""End-to-end batch jobs, each a plain function that a scheduler can call."""
