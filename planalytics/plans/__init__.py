"""Report tables and analyses composed from the operators."""
