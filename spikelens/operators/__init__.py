"""DataFrame -> DataFrame operators. None creates a session or reads the clock."""
