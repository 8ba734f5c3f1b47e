"""Results that are kept current while records arrive."""
