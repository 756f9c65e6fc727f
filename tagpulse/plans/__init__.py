"""End-to-end batch jobs composed from the operators, one per input and question."""
