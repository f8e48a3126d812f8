"""Reading tables and landed files; writing table sinks."""
