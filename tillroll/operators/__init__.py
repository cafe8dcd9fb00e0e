"""DataFrame operators: the star, reports, dashboard datasets and checks."""
