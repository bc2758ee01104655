"""JSON-configured batch jobs that validate their config, read each party's files, compute and commit output files."""
