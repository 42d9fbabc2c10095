"""Storage layer: overwritable outputs, partitioned tables and shared scratch space."""
