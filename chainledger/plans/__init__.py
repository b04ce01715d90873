"""Report plans and batch jobs built from the operators."""
