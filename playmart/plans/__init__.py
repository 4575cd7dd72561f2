"""Load plans that stage landing files, build the star schema and keep it up to date."""
