"""Jobs that ingest raw files into the merged history of school results, directory and crime data."""
