"""Reports on results, schools and candidates."""
