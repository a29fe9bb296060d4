"""Models trained on quote history."""
