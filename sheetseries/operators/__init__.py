"""DataFrame -> DataFrame operators over readings, files, mail and the registry."""
