"""Jobs: each ``run_*`` function reads the extracts in a folder and returns its report as a DataFrame."""
