"""Reading datasets, publishing new versions, and materializing intermediate results."""
