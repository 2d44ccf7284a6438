"""Input sources: workbooks, decoded sheets, stored tables and archived SQL scripts."""
