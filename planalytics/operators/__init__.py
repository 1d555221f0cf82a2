"""DataFrame-to-DataFrame building blocks of the plan jobs."""
