"""End-to-end batch jobs that take inputs and output locations, and are safe to rerun after an interruption."""
