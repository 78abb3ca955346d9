"""Tables updated incrementally from a tracking stream or from weekly files."""
