"""Reports and jobs for the candy dataset: piece counts by state and colour."""
