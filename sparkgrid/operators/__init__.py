"""DataFrame-to-DataFrame building blocks used by the end-to-end plans."""
