"""End-to-end batch jobs. Each is idempotent and safe to restart after an interruption."""
