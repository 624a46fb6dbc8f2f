"""Export report figures as downloadable text files with Danish headers and labels."""
