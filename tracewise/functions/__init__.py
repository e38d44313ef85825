"""Column-level functions: event order, time buckets, shares and labels."""
