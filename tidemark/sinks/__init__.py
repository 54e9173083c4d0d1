"""Writers: append-only layers, routed outputs, replaced snapshots, named tables, messages."""
