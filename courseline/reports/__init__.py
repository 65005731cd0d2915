"""Reports built on the class log: outcomes, progress charts, engagement and usage metrics."""
