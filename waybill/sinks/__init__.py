"""Writers for snapshots, tables and topics. They never delete or overwrite files."""
