"""Statistical models of exam results, and entity resolution for related codes."""
