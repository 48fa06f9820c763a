"""Jobs and reports built from the operators, each a function of a session and a table folder."""
