"""DataFrame-to-DataFrame building blocks of the card jobs."""
