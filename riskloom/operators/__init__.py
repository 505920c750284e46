"""DataFrame -> DataFrame operators. Column names are parameters wherever it matters."""
