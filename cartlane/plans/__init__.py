"""Jobs and ready-to-run queries composed from the operators."""
