"""Jobs: load, publish and refresh runs built from the operators."""
