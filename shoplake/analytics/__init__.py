"""Order history reports. Duplicate rows and all order statuses are included unless noted otherwise."""
