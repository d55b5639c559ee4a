"""Reading and writing tables, topics and workspaces."""
