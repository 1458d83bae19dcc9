"""End-to-end batch jobs that compose the operators and publish their results."""
