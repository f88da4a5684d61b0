"""DataFrame operators: instruction selection, decoding, routing, rollups."""
