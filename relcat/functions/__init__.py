"""Column expressions shared by the operators (version strings, dates, names, flavor URLs)."""
