"""Readers and writers: table scans with declared types, raw CSV intake,
file manifests and the materialised panel store."""
