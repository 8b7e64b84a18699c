"""Jobs over the stored tables: each takes a session and the table folder."""
