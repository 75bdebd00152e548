"""Table-level operators: geolocation, product discovery and catalogue, page
extraction, profiling and data-quality checks."""
