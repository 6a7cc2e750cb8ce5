"""Analysis steps, implemented as DataFrame transformations that are independent of storage paths."""
