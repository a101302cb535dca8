"""Table and report definitions, written as DataFrame transformations."""
