"""Storage layer: table definitions, reads and writes, and views over the star schema."""
