"""DataFrame-to-DataFrame building blocks of every job."""
