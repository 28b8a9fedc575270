"""Multi-job pipelines and the catalog of jobs exposed by the CLI."""
