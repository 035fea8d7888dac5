"""DataFrame -> DataFrame operators of the preparation and detector jobs."""
