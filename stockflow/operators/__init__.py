"""Generic DataFrame operators that handle data skew, so no hot key ends up in a single task."""
