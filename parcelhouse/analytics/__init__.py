"""Reports and statistical models over the cleaned shipments."""
