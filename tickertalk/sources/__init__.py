"""Storage layer: input tables, job output tables and the shared scratch directory."""
