"""Table storage: table definitions, atomic commits and shared scratch space."""
