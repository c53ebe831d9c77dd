"""Models trained on the catalogue and the capture history."""
