"""Writers: folders, labelled outputs, key-value upserts, bulk files, topics."""
