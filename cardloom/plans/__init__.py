"""Card pipelines that combine operators, sources and models to process purchase logs."""
