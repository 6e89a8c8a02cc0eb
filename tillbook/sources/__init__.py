"""Data sources and storage: databases, folders, the lake and the catalog."""
