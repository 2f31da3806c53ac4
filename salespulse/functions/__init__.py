"""Column-to-Column expressions; all run JVM-side inside whole-stage codegen."""
