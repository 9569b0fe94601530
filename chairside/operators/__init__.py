"""DataFrame-to-DataFrame building blocks of the booking and chat jobs."""
