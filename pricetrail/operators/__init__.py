"""DataFrame -> DataFrame operators over survey rows."""
