"""DataFrame -> DataFrame operators: reports, views, measures and checks."""
