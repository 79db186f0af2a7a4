"""Sources: landed feed tables, the source dictionary, raw mail and attachment decoders."""
