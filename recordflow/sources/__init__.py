"""Read source files and deliveries, and write tables to file systems and databases."""
