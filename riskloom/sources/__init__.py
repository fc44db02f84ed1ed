"""Table schemas, readers and snapshot loaders."""
