"""Lead times, on-time shipping and the backlog of unshipped orders."""
