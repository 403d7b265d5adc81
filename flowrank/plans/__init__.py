"""Report plans and jobs built from the operators."""
