"""Column expressions: address encoding, path labels and split keys."""
