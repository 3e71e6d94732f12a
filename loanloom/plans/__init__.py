"""End-to-end batch jobs that read from and write to storage. All are safe to rerun."""
