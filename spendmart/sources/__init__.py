"""Raw record sources and the gold warehouse."""
