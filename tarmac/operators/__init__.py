"""tarmac."""
