"""Jobs that build, export and store the tables of the star schema."""
