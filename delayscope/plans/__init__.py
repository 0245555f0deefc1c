"""Jobs (build, backfill, repair, register, ingest) and the named analyses over landed tables."""
