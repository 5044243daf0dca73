"""Jobs that validate the raw feed and load it into the play store."""
