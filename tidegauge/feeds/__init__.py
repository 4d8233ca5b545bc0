"""Parse raw feed responses and files from the landing zone into typed rows."""
