"""Reading text folders and writing key/value text."""
