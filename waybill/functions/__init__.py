"""JVM-native column expressions that return null for invalid input, regardless of ANSI mode."""
