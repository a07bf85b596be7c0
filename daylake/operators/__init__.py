"""DataFrame-to-DataFrame operators over responses and time entries."""
