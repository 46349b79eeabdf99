"""The five management reports, and the job that publishes them together."""
