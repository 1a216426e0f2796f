"""Login jobs: attempt reporting, member activity and abuse detection."""
