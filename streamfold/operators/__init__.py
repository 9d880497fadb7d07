"""Table, aggregate and join operators over record DataFrames."""
