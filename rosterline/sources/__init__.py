"""Table schemas, table sources and the conform jobs that validate inputs."""
