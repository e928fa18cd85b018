"""Jobs that compose operators into complete analyses over a folder of tables."""
