"""Readers and writers: landed feed, raw JSON pages, warehouse tables, snapshot, JDBC."""
