"""Table readers that apply declared schemas, and result writers."""
