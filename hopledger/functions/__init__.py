"""Column expressions shared by the jobs. All of them run in the JVM."""
