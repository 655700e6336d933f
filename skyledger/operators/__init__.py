"""DataFrame -> DataFrame operators over the weather tables."""
