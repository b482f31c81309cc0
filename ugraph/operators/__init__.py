"""DataFrame -> DataFrame operators on edge, triangle and run tables."""
