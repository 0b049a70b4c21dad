"""DataFrame-in, DataFrame-out building blocks of the shop's jobs."""
