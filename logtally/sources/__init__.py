"""Readers and writers at the edges of the jobs: tables, Kafka, text files, JDBC."""
