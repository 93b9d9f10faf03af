"""Readers and writers: files, raw lines, the catalog, relational databases and object stores."""
