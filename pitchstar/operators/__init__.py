"""DataFrame -> DataFrame operators: star building, analytics and checks."""
